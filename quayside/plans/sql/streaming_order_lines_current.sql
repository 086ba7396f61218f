-- streaming_order_lines_current: once every row has arrived, the latest line version per line.
SELECT * FROM order_lines_current
