-- uses: guarded_candidates, plan_moves_guarded
WITH from_lots AS (
    SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code,
           sum(optimized_move_qty) AS from_lot
    FROM plan_moves_guarded GROUP BY ALL
), from_sources AS (
    SELECT sku_number, sku_source, source_branch, sum(optimized_move_qty) AS from_source
    FROM plan_moves_guarded GROUP BY ALL
), offers AS (
    SELECT *, least(lot_capacity - coalesce(from_lot, 0), source_capacity - coalesce(from_source, 0)) AS spare
    FROM guarded_candidates
    LEFT JOIN from_lots USING (sku_number, sku_source, source_branch, lot_number, inventory_location_code)
    LEFT JOIN from_sources USING (sku_number, sku_source, source_branch)
)
SELECT moves.sku_number, moves.sku_source, moves.source_branch, moves.lot_number, moves.inventory_location_code,
       moves.destination_branch, optimized_move_qty,
       arg_min(offers.source_branch, priority_rank) AS fallback_branch,
       arg_min(offers.lot_number, priority_rank) AS fallback_lot_number,
       arg_min(offers.inventory_location_code, priority_rank) AS fallback_location_code,
       arg_min(spare, priority_rank) AS fallback_spare_qty
FROM plan_moves_guarded moves
LEFT JOIN offers ON offers.sku_number = moves.sku_number AND offers.sku_source = moves.sku_source
                AND offers.destination_branch = moves.destination_branch
                AND offers.source_branch <> moves.source_branch AND spare >= optimized_move_qty
GROUP BY ALL
