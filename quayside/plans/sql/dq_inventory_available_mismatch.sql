-- dq_inventory_available_mismatch: current stock rows whose available quantity does not add up.
SELECT 'inventory_available_mismatch' AS check_name, 'error' AS severity, 'inventory' AS entity,
    inventory_snapshot_id AS record_key,
    'available ' || CAST(available_qty AS VARCHAR) || ' <> on_hand - reserved = ' || CAST(on_hand_qty - reserved_qty AS VARCHAR) AS detail
FROM inventory_current
WHERE available_qty <> on_hand_qty - reserved_qty
