-- uses: guarded_candidates
WITH queue AS (
    FROM guarded_candidates onward WHERE NOT EXISTS (
        FROM transfer_orders earlier
        WHERE earlier.sku_number = onward.sku_number AND earlier.sku_source = onward.sku_source
          AND earlier.source_branch = onward.destination_branch AND earlier.destination_branch = onward.source_branch
          AND DATE '2025-06-30' - make_timestamp(epoch_us(delivered_at))::DATE BETWEEN 1 AND 182
    )
)
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       optimized_move_qty
FROM (
    -- include: serve_in_turn
)
WHERE optimized_move_qty > 0
