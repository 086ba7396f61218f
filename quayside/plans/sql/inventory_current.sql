-- inventory_current: latest delivered row per snapshot date, location and product.
SELECT strftime(snapshot_date, '%Y-%m-%d') || '~' || location_id || '~' || product_id AS inventory_snapshot_id,
    * EXCLUDE (rn)
FROM (
    SELECT *,
        COUNT(*) OVER (PARTITION BY snapshot_date, location_id, product_id) AS _source_row_count,
        ROW_NUMBER() OVER (PARTITION BY snapshot_date, location_id, product_id
                           ORDER BY source_updated_at DESC NULLS LAST, _loaded_at DESC,
                           _source_file_row_number DESC, _source_file_name DESC) AS rn
    FROM stg_inventory
    WHERE snapshot_date IS NOT NULL AND location_id IS NOT NULL AND product_id IS NOT NULL
) AS ranked
WHERE rn = 1
