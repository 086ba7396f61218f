-- customers_as_of: customer versions in effect at the start of the latest customer delivery day.
SELECT customer_id, customer_key, version_number, loyalty_tier, state_code, is_active, effective_from, effective_to
FROM customer_versions
WHERE customer_key <> 'UNKNOWN~0'
  AND effective_from <= (SELECT CAST(MAX(delivery_date) AS TIMESTAMP) FROM stg_customers)
  AND (SELECT CAST(MAX(delivery_date) AS TIMESTAMP) FROM stg_customers) < effective_to
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY version_number DESC) = 1
