-- late_arriving_orders: orders first delivered after their order date, with the delay in days.
SELECT c.order_id, CAST(c.ordered_at AS DATE) AS order_date, f.first_delivery_date,
    CAST(date_diff('day', CAST(c.ordered_at AS DATE), f.first_delivery_date) AS INTEGER) AS delay_days
FROM orders_current AS c
JOIN (
    SELECT order_id, MIN(delivery_date) AS first_delivery_date
    FROM stg_order_headers
    WHERE order_id IS NOT NULL AND delivery_date IS NOT NULL
    GROUP BY order_id
) AS f ON f.order_id = c.order_id
WHERE date_diff('day', CAST(c.ordered_at AS DATE), f.first_delivery_date) >= 1
