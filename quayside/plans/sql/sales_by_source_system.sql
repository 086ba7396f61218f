-- sales_by_source_system: daily active orders, units and line net sales per source system.
SELECT order_date, source_system, orders, units, net_sales,
    CAST(CASE WHEN orders = 0 THEN 0 ELSE ROUND(net_sales / orders, 2) END AS DECIMAL(38,2)) AS avg_order_value
FROM (
    SELECT order_date, source_system, COUNT(*) AS orders, SUM(units) AS units, SUM(lines_net_amount) AS net_sales
    FROM order_facts
    WHERE NOT is_cancelled
    GROUP BY order_date, source_system
) AS s
ORDER BY order_date NULLS LAST, source_system NULLS LAST
