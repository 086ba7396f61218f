-- streaming_orders_current: once every row has arrived, the latest header version per order.
SELECT * FROM orders_current
