-- uses: guarded_candidates
WITH queue AS (FROM guarded_candidates WHERE active_lane_flag = 1)
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       optimized_move_qty
FROM (
    -- include: serve_in_turn
)
WHERE optimized_move_qty > 0
