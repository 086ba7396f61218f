-- stg_customers: raw rows typed, trimmed and hashed, one row per raw row.
SELECT customer_id, email, first_name, last_name, state_code, country_code, created_at, updated_at, loyalty_tier, is_active, delivery_date, md5(concat(
        COALESCE(length(CAST(customer_id AS VARCHAR)) || ':' || CAST(customer_id AS VARCHAR), '-'),
        COALESCE(length(CAST(email AS VARCHAR)) || ':' || CAST(email AS VARCHAR), '-'),
        COALESCE(length(CAST(first_name AS VARCHAR)) || ':' || CAST(first_name AS VARCHAR), '-'),
        COALESCE(length(CAST(last_name AS VARCHAR)) || ':' || CAST(last_name AS VARCHAR), '-'),
        COALESCE(length(CAST(state_code AS VARCHAR)) || ':' || CAST(state_code AS VARCHAR), '-'),
        COALESCE(length(CAST(country_code AS VARCHAR)) || ':' || CAST(country_code AS VARCHAR), '-'),
        COALESCE(length(CAST(loyalty_tier AS VARCHAR)) || ':' || CAST(loyalty_tier AS VARCHAR), '-'),
        COALESCE(length(CAST(is_active AS VARCHAR)) || ':' || CAST(is_active AS VARCHAR), '-'),
        COALESCE(length(CAST(created_at AS VARCHAR)) || ':' || CAST(created_at AS VARCHAR), '-'))) AS _record_hash,
    _source_file_name, _source_file_row_number, _loaded_at
FROM (
    SELECT
        NULLIF(TRIM(customer_id, ' '), '') AS customer_id,
        LOWER(NULLIF(TRIM(email, ' '), '')) AS email,
        NULLIF(TRIM(first_name, ' '), '') AS first_name,
        NULLIF(TRIM(last_name, ' '), '') AS last_name,
        UPPER(NULLIF(TRIM(state, ' '), '')) AS state_code,
        UPPER(NULLIF(TRIM(country, ' '), '')) AS country_code,
        CASE WHEN regexp_full_match(NULLIF(TRIM(created_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(NULLIF(TRIM(created_at, ' '), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_matches(NULLIF(TRIM(created_at, ' '), ''), '[+-][0-9]{2}:[0-9]{2}$') THEN (CASE WHEN substr(NULLIF(TRIM(created_at, ' '), ''), -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(NULLIF(TRIM(created_at, ' '), ''), -5, 2) AS INTEGER) * 60 + CAST(substr(NULLIF(TRIM(created_at, ' '), ''), -2, 2) AS INTEGER)) ELSE 0 END AS BIGINT)) END AS created_at,
        CASE WHEN regexp_full_match(NULLIF(TRIM(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(NULLIF(TRIM(updated_at, ' '), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_matches(NULLIF(TRIM(updated_at, ' '), ''), '[+-][0-9]{2}:[0-9]{2}$') THEN (CASE WHEN substr(NULLIF(TRIM(updated_at, ' '), ''), -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(NULLIF(TRIM(updated_at, ' '), ''), -5, 2) AS INTEGER) * 60 + CAST(substr(NULLIF(TRIM(updated_at, ' '), ''), -2, 2) AS INTEGER)) ELSE 0 END AS BIGINT)) END AS updated_at,
        NULLIF(TRIM(loyalty_tier, ' '), '') AS loyalty_tier,
        CASE WHEN LOWER(NULLIF(TRIM(is_active, ' '), '')) IN ('true','t','yes','y','on','1') THEN TRUE WHEN LOWER(NULLIF(TRIM(is_active, ' '), '')) IN ('false','f','no','n','off','0') THEN FALSE END AS is_active,
        TRY_CAST(NULLIF(regexp_extract(_source_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') AS DATE) AS delivery_date,
        _source_file_name, CAST(_source_file_row_number AS BIGINT) AS _source_file_row_number, _loaded_at
    FROM raw_customers
) AS typed
