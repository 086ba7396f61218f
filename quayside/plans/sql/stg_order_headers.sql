-- stg_order_headers: raw rows typed, trimmed and hashed, one row per raw row.
SELECT order_id, customer_id, ordered_at, order_status, currency_code, subtotal_amount, discount_amount, tax_amount, shipping_amount, total_amount, updated_at, source_system, delivery_date, md5(concat(
        COALESCE(length(CAST(order_id AS VARCHAR)) || ':' || CAST(order_id AS VARCHAR), '-'),
        COALESCE(length(CAST(customer_id AS VARCHAR)) || ':' || CAST(customer_id AS VARCHAR), '-'),
        COALESCE(length(CAST(order_status AS VARCHAR)) || ':' || CAST(order_status AS VARCHAR), '-'),
        COALESCE(length(CAST(currency_code AS VARCHAR)) || ':' || CAST(currency_code AS VARCHAR), '-'),
        COALESCE(length(CAST(source_system AS VARCHAR)) || ':' || CAST(source_system AS VARCHAR), '-'),
        COALESCE(length(CAST(subtotal_amount AS VARCHAR)) || ':' || CAST(subtotal_amount AS VARCHAR), '-'),
        COALESCE(length(CAST(discount_amount AS VARCHAR)) || ':' || CAST(discount_amount AS VARCHAR), '-'),
        COALESCE(length(CAST(tax_amount AS VARCHAR)) || ':' || CAST(tax_amount AS VARCHAR), '-'),
        COALESCE(length(CAST(shipping_amount AS VARCHAR)) || ':' || CAST(shipping_amount AS VARCHAR), '-'),
        COALESCE(length(CAST(total_amount AS VARCHAR)) || ':' || CAST(total_amount AS VARCHAR), '-'),
        COALESCE(length(CAST(ordered_at AS VARCHAR)) || ':' || CAST(ordered_at AS VARCHAR), '-'))) AS _record_hash,
    _source_file_name, _source_file_row_number, _loaded_at
FROM (
    SELECT
        NULLIF(TRIM(order_id, ' '), '') AS order_id,
        NULLIF(TRIM(customer_id, ' '), '') AS customer_id,
        CASE WHEN regexp_full_match(NULLIF(TRIM(order_ts, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(NULLIF(TRIM(order_ts, ' '), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_matches(NULLIF(TRIM(order_ts, ' '), ''), '[+-][0-9]{2}:[0-9]{2}$') THEN (CASE WHEN substr(NULLIF(TRIM(order_ts, ' '), ''), -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(NULLIF(TRIM(order_ts, ' '), ''), -5, 2) AS INTEGER) * 60 + CAST(substr(NULLIF(TRIM(order_ts, ' '), ''), -2, 2) AS INTEGER)) ELSE 0 END AS BIGINT)) END AS ordered_at,
        UPPER(NULLIF(TRIM(status, ' '), '')) AS order_status,
        UPPER(NULLIF(TRIM(currency, ' '), '')) AS currency_code,
        CASE WHEN regexp_full_match(NULLIF(TRIM(subtotal, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(subtotal, ' '), '') AS DECIMAL(12,2)) END AS subtotal_amount,
        CASE WHEN regexp_full_match(NULLIF(TRIM(discount, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(discount, ' '), '') AS DECIMAL(12,2)) END AS discount_amount,
        CASE WHEN regexp_full_match(NULLIF(TRIM(tax, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(tax, ' '), '') AS DECIMAL(12,2)) END AS tax_amount,
        CASE WHEN regexp_full_match(NULLIF(TRIM(shipping, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(shipping, ' '), '') AS DECIMAL(12,2)) END AS shipping_amount,
        CASE WHEN regexp_full_match(NULLIF(TRIM(total, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(TRIM(total, ' '), '') AS DECIMAL(12,2)) END AS total_amount,
        CASE WHEN regexp_full_match(NULLIF(TRIM(updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(NULLIF(TRIM(updated_at, ' '), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_matches(NULLIF(TRIM(updated_at, ' '), ''), '[+-][0-9]{2}:[0-9]{2}$') THEN (CASE WHEN substr(NULLIF(TRIM(updated_at, ' '), ''), -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(NULLIF(TRIM(updated_at, ' '), ''), -5, 2) AS INTEGER) * 60 + CAST(substr(NULLIF(TRIM(updated_at, ' '), ''), -2, 2) AS INTEGER)) ELSE 0 END AS BIGINT)) END AS updated_at,
        UPPER(NULLIF(TRIM(source_system, ' '), '')) AS source_system,
        TRY_CAST(NULLIF(regexp_extract(_source_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') AS DATE) AS delivery_date,
        _source_file_name, CAST(_source_file_row_number AS BIGINT) AS _source_file_row_number, _loaded_at
    FROM raw_order_headers
) AS typed
