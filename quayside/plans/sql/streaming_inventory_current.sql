-- streaming_inventory_current: once every row has arrived, the latest stock row per date, location and product.
SELECT * FROM inventory_current
