-- accepted_values_violations: staged values outside the accepted lists, per rule and value.
SELECT 'stg_order_headers' AS table_name, 'order_status' AS column_name, order_status AS value, COUNT(*) AS row_count
FROM stg_order_headers WHERE order_status IS NOT NULL AND order_status NOT IN ('PAID', 'CANCELLED') GROUP BY order_status
UNION ALL
SELECT 'stg_order_headers', 'currency_code', currency_code, COUNT(*)
FROM stg_order_headers WHERE currency_code IS NOT NULL AND currency_code NOT IN ('USD') GROUP BY currency_code
UNION ALL
SELECT 'stg_customers', 'loyalty_tier', loyalty_tier, COUNT(*)
FROM stg_customers WHERE loyalty_tier IS NOT NULL AND loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold') GROUP BY loyalty_tier
