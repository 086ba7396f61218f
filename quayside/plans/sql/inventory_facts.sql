-- inventory_facts: the inventory snapshot fact without load stamps.
SELECT i.inventory_snapshot_id, i.snapshot_date, i.location_id, COALESCE(p.product_key, 'UNKNOWN~0') AS product_key,
    i.product_id, i.on_hand_qty, i.reserved_qty, i.available_qty,
    i.on_hand_qty * p.unit_cost AS on_hand_value_at_cost, i.source_updated_at, i._loaded_at AS _source_loaded_at
FROM inventory_current AS i
LEFT JOIN product_versions AS p ON p.product_key <> 'UNKNOWN~0' AND p.product_id = i.product_id
    AND p.effective_from <= COALESCE(i.source_updated_at, CAST(i.snapshot_date AS TIMESTAMP) + INTERVAL 86399 SECOND)
    AND COALESCE(i.source_updated_at, CAST(i.snapshot_date AS TIMESTAMP) + INTERVAL 86399 SECOND) < p.effective_to
QUALIFY ROW_NUMBER() OVER (PARTITION BY i.inventory_snapshot_id ORDER BY p.version_number DESC NULLS LAST) = 1
