-- not_null_violations: NULL counts of identifying columns, only columns with NULLs.
SELECT * FROM (
    SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM stg_customers
    UNION ALL SELECT 'stg_products', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM stg_products
    UNION ALL SELECT 'stg_order_headers', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM stg_order_headers
    UNION ALL SELECT 'stg_order_lines', 'order_line_id', COUNT(*) FILTER (WHERE order_line_id IS NULL) FROM stg_order_lines
    UNION ALL SELECT 'stg_inventory', 'snapshot_date', COUNT(*) FILTER (WHERE snapshot_date IS NULL) FROM stg_inventory
    UNION ALL SELECT 'stg_inventory', 'location_id', COUNT(*) FILTER (WHERE location_id IS NULL) FROM stg_inventory
    UNION ALL SELECT 'stg_inventory', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM stg_inventory
    UNION ALL SELECT 'fct_order_lines', 'customer_key', COUNT(*) FILTER (WHERE customer_key IS NULL) FROM order_line_facts
    UNION ALL SELECT 'fct_order_lines', 'product_key', COUNT(*) FILTER (WHERE product_key IS NULL) FROM order_line_facts
    UNION ALL SELECT 'fct_orders', 'customer_key', COUNT(*) FILTER (WHERE customer_key IS NULL) FROM order_facts
    UNION ALL SELECT 'fct_inventory_snapshot', 'product_key', COUNT(*) FILTER (WHERE product_key IS NULL) FROM inventory_facts
) AS counts
WHERE null_rows > 0
