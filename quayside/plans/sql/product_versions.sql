-- product_versions: product dimension rows (join windows and the unknown member), without load stamps.
SELECT product_version_id AS product_key, product_id, version_number, sku, product_name, brand, category,
    list_price, unit_cost, is_active, valid_from, valid_to,
    CASE WHEN version_number = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END AS effective_from,
    COALESCE(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
    is_current, is_deleted_in_source
FROM products_history
UNION ALL
SELECT 'UNKNOWN~0', 'UNKNOWN', 0, NULL, 'Unknown', 'Unknown', 'Unknown', NULL, NULL, NULL,
    TIMESTAMP '1900-01-01 00:00:00', NULL, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 00:00:00', TRUE, FALSE
