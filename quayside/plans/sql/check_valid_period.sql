-- check_valid_period: history versions whose validity window is empty or reversed.
SELECT 'customer' AS entity, customer_version_id AS version_id, valid_from, valid_to
FROM customers_history WHERE valid_to IS NOT NULL AND valid_from IS NOT NULL AND valid_to <= valid_from
UNION ALL
SELECT 'product', product_version_id, valid_from, valid_to
FROM products_history WHERE valid_to IS NOT NULL AND valid_from IS NOT NULL AND valid_to <= valid_from
