-- uses: resolved_candidates
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, lot_capacity AS capacity,
       count(DISTINCT feasible_move_qty_row) AS distinct_values
FROM resolved_candidates GROUP BY ALL
