-- uses: guarded_candidates, feasible_quantities, prepared_demand
WITH lots AS (
    SELECT sku_number, sku_source, branch_code, max(max_available_to_move) AS most,
           if(lot_number IS NULL OR inventory_location_code IS NULL, 0, greatest(min(feasible_move_qty_row), 0)) AS held
    FROM feasible_quantities GROUP BY sku_number, sku_source, branch_code, lot_number, inventory_location_code
), kept AS (
    SELECT sku_number AS sku, sku_source AS origin, branch_code, offered, least(offered, wanted) AS units
    FROM (SELECT sku_number, sku_source, branch_code, least(sum(held), greatest(max(most), 0)) AS offered
          FROM lots GROUP BY ALL)
    JOIN (SELECT sku_number, sku_source, branch_code, greatest(max(max_available_to_receive), 0) AS wanted
          FROM prepared_demand GROUP BY ALL) USING (sku_number, sku_source, branch_code)
    WHERE wanted > 0
), queue AS (
    SELECT guarded_candidates.* REPLACE (
        greatest(least(source_capacity, sender.offered) - coalesce(sender.units, 0), 0) AS source_capacity,
        greatest(destination_capacity - coalesce(receiver.units, 0), 0) AS destination_capacity
    )
    FROM guarded_candidates
    LEFT JOIN kept sender
           ON sender.sku = sku_number AND sender.origin = sku_source AND sender.branch_code = source_branch
    LEFT JOIN kept receiver
           ON receiver.sku = sku_number AND receiver.origin = sku_source AND receiver.branch_code = destination_branch
)
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       optimized_move_qty
FROM (
    -- include: serve_in_turn
)
WHERE optimized_move_qty > 0
