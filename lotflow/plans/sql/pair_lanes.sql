-- uses: scored_candidates
SELECT sku_number, sku_source, source_branch_code, source_lot_number, source_inventory_location_code,
       destination_branch_code, from_branch, to_branch, effective_from, effective_thru
FROM scored_candidates
