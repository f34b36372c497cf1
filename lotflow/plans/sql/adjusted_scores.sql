-- uses: scored_candidates
SELECT sku_number, sku_source, source_branch_code, source_lot_number, source_inventory_location_code,
       destination_branch_code, destination_candidate_score, active_lane_flag, destination_candidate_score_adjusted
FROM scored_candidates
