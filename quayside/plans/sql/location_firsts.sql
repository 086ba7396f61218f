-- location_firsts: each location seen in inventory with its first snapshot date (no load stamps).
SELECT location_id, MIN(snapshot_date) AS first_snapshot_date
FROM inventory_current
GROUP BY location_id
