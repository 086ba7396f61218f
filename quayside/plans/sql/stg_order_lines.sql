-- stg_order_lines: raw rows typed, trimmed and hashed, one row per raw row.
SELECT order_line_id, order_id, product_id, quantity, unit_price, line_discount_amount, line_total_amount, updated_at, delivery_date, md5(concat(
        COALESCE(length(CAST(order_line_id AS VARCHAR)) || ':' || CAST(order_line_id AS VARCHAR), '-'),
        COALESCE(length(CAST(order_id AS VARCHAR)) || ':' || CAST(order_id AS VARCHAR), '-'),
        COALESCE(length(CAST(product_id AS VARCHAR)) || ':' || CAST(product_id AS VARCHAR), '-'),
        COALESCE(length(CAST(quantity AS VARCHAR)) || ':' || CAST(quantity AS VARCHAR), '-'),
        COALESCE(length(CAST(unit_price AS VARCHAR)) || ':' || CAST(unit_price AS VARCHAR), '-'),
        COALESCE(length(CAST(line_discount_amount AS VARCHAR)) || ':' || CAST(line_discount_amount AS VARCHAR), '-'),
        COALESCE(length(CAST(line_total_amount AS VARCHAR)) || ':' || CAST(line_total_amount AS VARCHAR), '-'))) AS _record_hash,
    _source_file_name, _source_file_row_number, _loaded_at
FROM (
    SELECT
        NULLIF(TRIM(line_id, ' '), '') AS order_line_id,
        NULLIF(TRIM(order_id, ' '), '') AS order_id,
        NULLIF(TRIM(product_id, ' '), '') AS product_id,
        CASE WHEN regexp_full_match(NULLIF(TRIM(quantity, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(NULLIF(TRIM(quantity, ' '), '') AS DECIMAL(38,0)) AS BIGINT) END AS quantity,
        CASE WHEN regexp_full_match(NULLIF(TRIM(unit_price, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(unit_price, ' '), '') AS DECIMAL(12,2)) END AS unit_price,
        CASE WHEN regexp_full_match(NULLIF(TRIM(line_discount, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(line_discount, ' '), '') AS DECIMAL(12,2)) END AS line_discount_amount,
        CASE WHEN regexp_full_match(NULLIF(TRIM(line_total, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(line_total, ' '), '') AS DECIMAL(12,2)) END AS line_total_amount,
        CASE WHEN regexp_full_match(NULLIF(TRIM(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(NULLIF(TRIM(updated_at, ' '), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_matches(NULLIF(TRIM(updated_at, ' '), ''), '[+-][0-9]{2}:[0-9]{2}$') THEN (CASE WHEN substr(NULLIF(TRIM(updated_at, ' '), ''), -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(NULLIF(TRIM(updated_at, ' '), ''), -5, 2) AS INTEGER) * 60 + CAST(substr(NULLIF(TRIM(updated_at, ' '), ''), -2, 2) AS INTEGER)) ELSE 0 END AS BIGINT)) END AS updated_at,
        TRY_CAST(NULLIF(regexp_extract(_source_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') AS DATE) AS delivery_date,
        _source_file_name, CAST(_source_file_row_number AS BIGINT) AS _source_file_row_number, _loaded_at
    FROM raw_order_lines
) AS typed
