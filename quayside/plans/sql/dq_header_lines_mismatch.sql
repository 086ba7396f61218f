-- dq_header_lines_mismatch: orders not reconciled to the net of their lines.
SELECT 'header_lines_mismatch' AS check_name, 'warn' AS severity, 'order' AS entity, order_id AS record_key,
    'subtotal - discount = ' || CAST(subtotal_amount - discount_amount AS VARCHAR) || ' but lines net = '
        || COALESCE(CAST(lines_net_amount AS VARCHAR), 'no lines') AS detail
FROM order_facts
WHERE NOT is_reconciled
