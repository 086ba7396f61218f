-- inventory_by_brand_category: stock per brand and category at the latest snapshot.
SELECT brand, category, SUM(on_hand_qty) AS on_hand, SUM(available_qty) AS available,
    SUM(on_hand_value_at_cost) AS value_at_cost
FROM rpt_inventory_position
GROUP BY brand, category
ORDER BY value_at_cost DESC NULLS LAST
