-- incremental_customers_history: once every row has arrived, the customer history over all rows.
SELECT * FROM customers_history
