-- stg_inventory: raw rows typed, trimmed and hashed, one row per raw row.
SELECT snapshot_date, location_id, product_id, on_hand_qty, reserved_qty, available_qty, source_updated_at, delivery_date, md5(concat(
        COALESCE(length(CAST(snapshot_date AS VARCHAR)) || ':' || CAST(snapshot_date AS VARCHAR), '-'),
        COALESCE(length(CAST(location_id AS VARCHAR)) || ':' || CAST(location_id AS VARCHAR), '-'),
        COALESCE(length(CAST(product_id AS VARCHAR)) || ':' || CAST(product_id AS VARCHAR), '-'),
        COALESCE(length(CAST(on_hand_qty AS VARCHAR)) || ':' || CAST(on_hand_qty AS VARCHAR), '-'),
        COALESCE(length(CAST(reserved_qty AS VARCHAR)) || ':' || CAST(reserved_qty AS VARCHAR), '-'),
        COALESCE(length(CAST(available_qty AS VARCHAR)) || ':' || CAST(available_qty AS VARCHAR), '-'))) AS _record_hash,
    _source_file_name, _source_file_row_number, _loaded_at
FROM (
    SELECT
        CASE WHEN regexp_full_match(NULLIF(TRIM(snapshot_date, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(TRIM(snapshot_date, ' '), '') AS DATE) END AS snapshot_date,
        UPPER(NULLIF(TRIM(location_id, ' '), '')) AS location_id,
        NULLIF(TRIM(product_id, ' '), '') AS product_id,
        CASE WHEN regexp_full_match(NULLIF(TRIM(on_hand_qty, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(NULLIF(TRIM(on_hand_qty, ' '), '') AS DECIMAL(38,0)) AS BIGINT) END AS on_hand_qty,
        CASE WHEN regexp_full_match(NULLIF(TRIM(reserved_qty, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(NULLIF(TRIM(reserved_qty, ' '), '') AS DECIMAL(38,0)) AS BIGINT) END AS reserved_qty,
        CASE WHEN regexp_full_match(NULLIF(TRIM(available_qty, ' '), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(NULLIF(TRIM(available_qty, ' '), '') AS DECIMAL(38,0)) AS BIGINT) END AS available_qty,
        CASE WHEN regexp_full_match(NULLIF(TRIM(source_updated_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(NULLIF(TRIM(source_updated_at, ' '), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_matches(NULLIF(TRIM(source_updated_at, ' '), ''), '[+-][0-9]{2}:[0-9]{2}$') THEN (CASE WHEN substr(NULLIF(TRIM(source_updated_at, ' '), ''), -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(NULLIF(TRIM(source_updated_at, ' '), ''), -5, 2) AS INTEGER) * 60 + CAST(substr(NULLIF(TRIM(source_updated_at, ' '), ''), -2, 2) AS INTEGER)) ELSE 0 END AS BIGINT)) END AS source_updated_at,
        TRY_CAST(NULLIF(regexp_extract(_source_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') AS DATE) AS delivery_date,
        _source_file_name, CAST(_source_file_row_number AS BIGINT) AS _source_file_row_number, _loaded_at
    FROM raw_inventory
) AS typed
