-- uses: served_candidates
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch, priority_rank,
       lot_left, source_left, destination_left, optimized_move_qty,
       CASE amount WHEN lot_left THEN 'lot' WHEN source_left THEN 'source' ELSE 'destination' END AS limited_by
FROM served_candidates
