-- trace_record: every raw version of the orders received in more than one version.
SELECT order_id, status, total, updated_at, _source_file_name, _source_file_row_number, _loaded_at
FROM raw_order_headers
WHERE order_id IN (SELECT order_id FROM orders_current WHERE _version_count > 1)
ORDER BY order_id, _loaded_at, _source_file_row_number
