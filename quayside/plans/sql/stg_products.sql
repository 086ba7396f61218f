-- stg_products: raw rows typed, trimmed and hashed, one row per raw row.
SELECT product_id, sku, product_name, category, brand, list_price, unit_cost, is_active, updated_at, delivery_date, md5(concat(
        COALESCE(length(CAST(product_id AS VARCHAR)) || ':' || CAST(product_id AS VARCHAR), '-'),
        COALESCE(length(CAST(sku AS VARCHAR)) || ':' || CAST(sku AS VARCHAR), '-'),
        COALESCE(length(CAST(product_name AS VARCHAR)) || ':' || CAST(product_name AS VARCHAR), '-'),
        COALESCE(length(CAST(category AS VARCHAR)) || ':' || CAST(category AS VARCHAR), '-'),
        COALESCE(length(CAST(brand AS VARCHAR)) || ':' || CAST(brand AS VARCHAR), '-'),
        COALESCE(length(CAST(list_price AS VARCHAR)) || ':' || CAST(list_price AS VARCHAR), '-'),
        COALESCE(length(CAST(unit_cost AS VARCHAR)) || ':' || CAST(unit_cost AS VARCHAR), '-'),
        COALESCE(length(CAST(is_active AS VARCHAR)) || ':' || CAST(is_active AS VARCHAR), '-'))) AS _record_hash,
    _source_file_name, _source_file_row_number, _loaded_at
FROM (
    SELECT
        NULLIF(TRIM(product_id, ' '), '') AS product_id,
        UPPER(NULLIF(TRIM(sku, ' '), '')) AS sku,
        NULLIF(TRIM(product_name, ' '), '') AS product_name,
        NULLIF(TRIM(category, ' '), '') AS category,
        NULLIF(TRIM(brand, ' '), '') AS brand,
        CASE WHEN regexp_full_match(NULLIF(TRIM(list_price, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(list_price, ' '), '') AS DECIMAL(12,2)) END AS list_price,
        CASE WHEN regexp_full_match(NULLIF(TRIM(unit_cost, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(unit_cost, ' '), '') AS DECIMAL(12,2)) END AS unit_cost,
        CASE WHEN LOWER(NULLIF(TRIM(is_active, ' '), '')) IN ('true','t','yes','y','on','1') THEN TRUE WHEN LOWER(NULLIF(TRIM(is_active, ' '), '')) IN ('false','f','no','n','off','0') THEN FALSE END AS is_active,
        CASE WHEN regexp_full_match(NULLIF(TRIM(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(NULLIF(TRIM(updated_at, ' '), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_matches(NULLIF(TRIM(updated_at, ' '), ''), '[+-][0-9]{2}:[0-9]{2}$') THEN (CASE WHEN substr(NULLIF(TRIM(updated_at, ' '), ''), -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(NULLIF(TRIM(updated_at, ' '), ''), -5, 2) AS INTEGER) * 60 + CAST(substr(NULLIF(TRIM(updated_at, ' '), ''), -2, 2) AS INTEGER)) ELSE 0 END AS BIGINT)) END AS updated_at,
        TRY_CAST(NULLIF(regexp_extract(_source_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') AS DATE) AS delivery_date,
        _source_file_name, CAST(_source_file_row_number AS BIGINT) AS _source_file_row_number, _loaded_at
    FROM raw_products
) AS typed
