-- order_facts: the order fact without load stamps.
WITH rollups AS (
    SELECT order_id, COUNT(*) AS line_count, SUM(quantity) AS units,
        SUM(quantity * unit_price) AS lines_gross_amount, SUM(line_discount_amount) AS lines_discount_amount,
        SUM(line_total_amount) AS lines_net_amount, MAX(_loaded_at) AS lines_loaded_at
    FROM order_lines_current WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT h.order_id, CAST(h.ordered_at AS DATE) AS order_date, h.ordered_at,
    COALESCE(c.customer_key, 'UNKNOWN~0') AS customer_key, h.customer_id, h.order_status,
    COALESCE(h.order_status = 'CANCELLED', FALSE) AS is_cancelled, h.currency_code, h.source_system,
    h.subtotal_amount, h.discount_amount, h.tax_amount, h.shipping_amount, h.total_amount,
    COALESCE(r.line_count, 0) AS line_count, r.units, r.lines_gross_amount, r.lines_discount_amount,
    r.lines_net_amount,
    COALESCE(h.subtotal_amount - h.discount_amount = r.lines_net_amount, FALSE) AS is_reconciled,
    GREATEST(h._loaded_at, r.lines_loaded_at) AS _source_loaded_at
FROM orders_current AS h
LEFT JOIN rollups AS r ON r.order_id = h.order_id
LEFT JOIN customer_versions AS c ON c.customer_key <> 'UNKNOWN~0' AND c.customer_id = h.customer_id
    AND c.effective_from <= h.ordered_at AND h.ordered_at < c.effective_to
QUALIFY ROW_NUMBER() OVER (PARTITION BY h.order_id ORDER BY c.version_number DESC NULLS LAST) = 1
