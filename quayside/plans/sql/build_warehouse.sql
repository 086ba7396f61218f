-- build_warehouse: row counts of the seven gold tables a full build stores.
SELECT 'dim_customer' AS table_name, (SELECT COUNT(*) FROM customer_versions) AS row_count
UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM product_versions)
UNION ALL SELECT 'dim_location', (SELECT COUNT(*) FROM location_firsts)
UNION ALL SELECT 'dim_date', (SELECT COUNT(*) FROM calendar_days)
UNION ALL SELECT 'fct_order_lines', (SELECT COUNT(*) FROM order_line_facts)
UNION ALL SELECT 'fct_orders', (SELECT COUNT(*) FROM order_facts)
UNION ALL SELECT 'fct_inventory_snapshot', (SELECT COUNT(*) FROM inventory_facts)
