-- unique_violations: key values seen more than once in current-state, history and gold tables.
SELECT 'orders_current' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM orders_current WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_lines_current' AS table_name, 'order_line_id' AS column_name, CAST(order_line_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM order_lines_current WHERE order_line_id IS NOT NULL GROUP BY order_line_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'inventory_current' AS table_name, 'inventory_snapshot_id' AS column_name, CAST(inventory_snapshot_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM inventory_current WHERE inventory_snapshot_id IS NOT NULL GROUP BY inventory_snapshot_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers_history' AS table_name, 'customer_version_id' AS column_name, CAST(customer_version_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM customers_history WHERE customer_version_id IS NOT NULL GROUP BY customer_version_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products_history' AS table_name, 'product_version_id' AS column_name, CAST(product_version_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM products_history WHERE product_version_id IS NOT NULL GROUP BY product_version_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM customer_versions WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_product' AS table_name, 'product_key' AS column_name, CAST(product_key AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM product_versions WHERE product_key IS NOT NULL GROUP BY product_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_location' AS table_name, 'location_id' AS column_name, CAST(location_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM location_firsts WHERE location_id IS NOT NULL GROUP BY location_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'date_day' AS column_name, CAST(date_day AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM calendar_days WHERE date_day IS NOT NULL GROUP BY date_day HAVING COUNT(*) > 1
UNION ALL
SELECT 'fct_order_lines' AS table_name, 'order_line_id' AS column_name, CAST(order_line_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM order_line_facts WHERE order_line_id IS NOT NULL GROUP BY order_line_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'fct_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM order_facts WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'fct_inventory_snapshot' AS table_name, 'inventory_snapshot_id' AS column_name, CAST(inventory_snapshot_id AS VARCHAR) AS value, COUNT(*) AS occurrences
FROM inventory_facts WHERE inventory_snapshot_id IS NOT NULL GROUP BY inventory_snapshot_id HAVING COUNT(*) > 1
