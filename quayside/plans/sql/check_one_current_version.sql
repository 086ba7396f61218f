-- check_one_current_version: history keys without exactly one current version.
SELECT 'customer' AS entity, customer_id AS record_key, COUNT(*) FILTER (WHERE is_current) AS current_versions
FROM customers_history GROUP BY customer_id HAVING COUNT(*) FILTER (WHERE is_current) <> 1
UNION ALL
SELECT 'product', product_id, COUNT(*) FILTER (WHERE is_current)
FROM products_history GROUP BY product_id HAVING COUNT(*) FILTER (WHERE is_current) <> 1
