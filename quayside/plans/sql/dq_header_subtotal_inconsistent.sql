-- dq_header_subtotal_inconsistent: orders whose subtotal matches neither lines gross nor lines net.
SELECT 'header_subtotal_inconsistent' AS check_name, 'warn' AS severity, 'order' AS entity, order_id AS record_key,
    'subtotal ' || CAST(subtotal_amount AS VARCHAR) || ' matches neither lines gross ' || CAST(lines_gross_amount AS VARCHAR)
        || ' nor lines net ' || CAST(lines_net_amount AS VARCHAR) || '; header discount ' || CAST(discount_amount AS VARCHAR)
        || ' vs line discounts ' || CAST(lines_discount_amount AS VARCHAR) AS detail
FROM order_facts
WHERE line_count > 0 AND subtotal_amount <> lines_gross_amount AND subtotal_amount <> lines_net_amount
