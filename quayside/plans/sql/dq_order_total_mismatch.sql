-- dq_order_total_mismatch: current orders whose total does not add up.
SELECT 'order_total_mismatch' AS check_name, 'error' AS severity, 'order_header' AS entity, order_id AS record_key,
    'total ' || CAST(total_amount AS VARCHAR) || ' <> subtotal - discount + tax + shipping = '
        || CAST(subtotal_amount - discount_amount + tax_amount + shipping_amount AS VARCHAR) AS detail
FROM orders_current
WHERE total_amount <> subtotal_amount - discount_amount + tax_amount + shipping_amount
