-- load_history: every loaded file per feed with delivery date, load instant and row count.
WITH files AS (
    SELECT 'customers' AS feed, _source_file_name, _loaded_at FROM raw_customers
    UNION ALL SELECT 'products', _source_file_name, _loaded_at FROM raw_products
    UNION ALL SELECT 'order_headers', _source_file_name, _loaded_at FROM raw_order_headers
    UNION ALL SELECT 'order_lines', _source_file_name, _loaded_at FROM raw_order_lines
    UNION ALL SELECT 'inventory', _source_file_name, _loaded_at FROM raw_inventory
)
SELECT feed, _source_file_name,
    TRY_CAST(NULLIF(regexp_extract(_source_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0), '') AS DATE) AS delivery_date,
    MAX(_loaded_at) AS loaded_at, COUNT(*) AS row_count
FROM files
GROUP BY feed, _source_file_name
ORDER BY loaded_at, _source_file_name
