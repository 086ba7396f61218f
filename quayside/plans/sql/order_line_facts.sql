-- order_line_facts: the sales line fact without load stamps.
SELECT l.order_line_id, l.order_id, CAST(h.ordered_at AS DATE) AS order_date, h.ordered_at,
    COALESCE(c.customer_key, 'UNKNOWN~0') AS customer_key, COALESCE(p.product_key, 'UNKNOWN~0') AS product_key,
    h.customer_id, l.product_id, h.order_status, COALESCE(h.order_status = 'CANCELLED', FALSE) AS is_cancelled,
    h.currency_code, l.quantity, l.unit_price, l.quantity * l.unit_price AS gross_amount,
    l.line_discount_amount AS discount_amount, l.line_total_amount AS net_amount,
    l.quantity * p.unit_cost AS cost_amount, l.line_total_amount - l.quantity * p.unit_cost AS margin_amount,
    GREATEST(l._loaded_at, h._loaded_at) AS _source_loaded_at
FROM order_lines_current AS l
LEFT JOIN orders_current AS h ON l.order_id = h.order_id
LEFT JOIN customer_versions AS c ON c.customer_key <> 'UNKNOWN~0' AND c.customer_id = h.customer_id
    AND c.effective_from <= h.ordered_at AND h.ordered_at < c.effective_to
LEFT JOIN product_versions AS p ON p.product_key <> 'UNKNOWN~0' AND p.product_id = l.product_id
    AND p.effective_from <= h.ordered_at AND h.ordered_at < p.effective_to
QUALIFY ROW_NUMBER() OVER (PARTITION BY l.order_line_id
                           ORDER BY c.version_number DESC NULLS LAST, p.version_number DESC NULLS LAST) = 1
