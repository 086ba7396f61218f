-- dq_line_total_mismatch: current lines whose total does not add up.
SELECT 'line_total_mismatch' AS check_name, 'error' AS severity, 'order_line' AS entity, order_line_id AS record_key,
    'line_total ' || CAST(line_total_amount AS VARCHAR) || ' <> quantity * unit_price - line_discount = '
        || CAST(CAST(quantity * unit_price - line_discount_amount AS DECIMAL(38,2)) AS VARCHAR) AS detail
FROM order_lines_current
WHERE line_total_amount <> quantity * unit_price - line_discount_amount
