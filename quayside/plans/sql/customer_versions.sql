-- customer_versions: customer dimension rows (join windows and the unknown member), without load stamps.
SELECT customer_version_id AS customer_key, customer_id, version_number, first_name, last_name, email,
    state_code, country_code, loyalty_tier, is_active, created_at, valid_from, valid_to,
    CASE WHEN version_number = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END AS effective_from,
    COALESCE(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
    is_current, is_deleted_in_source
FROM customers_history
UNION ALL
SELECT 'UNKNOWN~0', 'UNKNOWN', 0, 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL,
    TIMESTAMP '1900-01-01 00:00:00', NULL, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 00:00:00', TRUE, FALSE
