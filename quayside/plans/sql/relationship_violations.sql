-- relationship_violations: fact keys without a dimension parent.
SELECT 'fct_order_lines.customer_key → dim_customer.customer_key' AS relationship, CAST(x.order_line_id AS VARCHAR) AS child_key, CAST(x.customer_key AS VARCHAR) AS missing_value
FROM order_line_facts AS x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_versions AS y WHERE y.customer_key = x.customer_key)
UNION ALL
SELECT 'fct_order_lines.product_key → dim_product.product_key' AS relationship, CAST(x.order_line_id AS VARCHAR) AS child_key, CAST(x.product_key AS VARCHAR) AS missing_value
FROM order_line_facts AS x WHERE x.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_versions AS y WHERE y.product_key = x.product_key)
UNION ALL
SELECT 'fct_orders.customer_key → dim_customer.customer_key' AS relationship, CAST(x.order_id AS VARCHAR) AS child_key, CAST(x.customer_key AS VARCHAR) AS missing_value
FROM order_facts AS x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_versions AS y WHERE y.customer_key = x.customer_key)
UNION ALL
SELECT 'fct_inventory_snapshot.product_key → dim_product.product_key' AS relationship, CAST(x.inventory_snapshot_id AS VARCHAR) AS child_key, CAST(x.product_key AS VARCHAR) AS missing_value
FROM inventory_facts AS x WHERE x.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_versions AS y WHERE y.product_key = x.product_key)
UNION ALL
SELECT 'fct_inventory_snapshot.location_id → dim_location.location_id' AS relationship, CAST(x.inventory_snapshot_id AS VARCHAR) AS child_key, CAST(x.location_id AS VARCHAR) AS missing_value
FROM inventory_facts AS x WHERE x.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_firsts AS y WHERE y.location_id = x.location_id)
