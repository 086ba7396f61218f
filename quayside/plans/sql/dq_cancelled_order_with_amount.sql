-- dq_cancelled_order_with_amount: cancelled orders that keep a non-zero total.
SELECT 'cancelled_order_with_amount' AS check_name, 'info' AS severity, 'order' AS entity, order_id AS record_key,
    'status CANCELLED but total ' || CAST(total_amount AS VARCHAR) || ' retained; excluded from net sales' AS detail
FROM order_facts
WHERE is_cancelled AND total_amount <> 0
