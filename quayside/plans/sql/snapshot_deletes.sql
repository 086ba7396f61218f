-- snapshot_deletes: snapshot keys whose latest delivery is before their feed's latest delivery.
WITH c AS (SELECT customer_id AS record_key, delivery_date FROM stg_customers
           WHERE customer_id IS NOT NULL AND delivery_date IS NOT NULL),
p AS (SELECT product_id AS record_key, delivery_date FROM stg_products
      WHERE product_id IS NOT NULL AND delivery_date IS NOT NULL),
keyed AS (
    SELECT 'customer' AS entity, record_key, MAX(delivery_date) AS last_seen_delivery_date,
           (SELECT MAX(delivery_date) FROM c) AS latest_delivery_date
    FROM c GROUP BY record_key
    UNION ALL
    SELECT 'product', record_key, MAX(delivery_date), (SELECT MAX(delivery_date) FROM p)
    FROM p GROUP BY record_key
)
SELECT entity, record_key, last_seen_delivery_date, latest_delivery_date
FROM keyed WHERE last_seen_delivery_date < latest_delivery_date
