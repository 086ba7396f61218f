-- order_lines_current: latest line version per line id, with rows and distinct versions received.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *,
        COUNT(*) OVER (PARTITION BY order_line_id) AS _source_row_count,
        CAST(COUNT(DISTINCT _record_hash) OVER (PARTITION BY order_line_id) AS INTEGER) AS _version_count,
        ROW_NUMBER() OVER (PARTITION BY order_line_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC,
                           _source_file_row_number DESC, _source_file_name DESC) AS rn
    FROM stg_order_lines
    WHERE order_line_id IS NOT NULL
) AS ranked
WHERE rn = 1
