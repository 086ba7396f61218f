-- customers_history: type 2 history from stacked full snapshots, one row per real change.
WITH per_delivery AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, delivery_date
            ORDER BY updated_at DESC NULLS FIRST, _loaded_at DESC, _source_file_row_number DESC,
                     _source_file_name DESC) AS rn
        FROM stg_customers WHERE customer_id IS NOT NULL) AS d
    WHERE rn = 1
),
marked AS (
    SELECT *,
        LAG(_record_hash) OVER (PARTITION BY customer_id ORDER BY delivery_date NULLS LAST) AS prev_hash,
        ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY delivery_date NULLS LAST) AS pos,
        MAX(delivery_date) OVER (PARTITION BY customer_id) AS last_seen_delivery_date
    FROM per_delivery
),
changes AS (
    SELECT * EXCLUDE (prev_hash, pos) FROM marked
    WHERE pos = 1 OR prev_hash IS DISTINCT FROM _record_hash
),
versioned AS (
    SELECT *,
        CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY delivery_date NULLS LAST) AS INTEGER) AS version_number,
        updated_at AS valid_from,
        LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY delivery_date NULLS LAST) AS valid_to,
        (SELECT MAX(delivery_date) FROM per_delivery) AS latest_delivery
    FROM changes
)
SELECT customer_id || '~' || CAST(version_number AS VARCHAR) AS customer_version_id,
    customer_id, email, first_name, last_name, state_code, country_code, created_at, updated_at, loyalty_tier, is_active,
    version_number, valid_from, valid_to,
    valid_to IS NULL AS is_current,
    valid_to IS NULL AND COALESCE(last_seen_delivery_date < latest_delivery, FALSE) AS is_deleted_in_source,
    last_seen_delivery_date, delivery_date AS first_seen_delivery_date,
    _record_hash, _source_file_name, _source_file_row_number, _loaded_at
FROM versioned
