-- uses: served_candidates
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, unit_cost_pmar_amount,
       destination_branch, days_to_dnsa, source_candidate_score, destination_candidate_score, active_lane_flag,
       destination_candidate_score_adjusted, feasible_move_qty_row, max_available_to_move, max_available_to_receive,
       optimized_move_qty
FROM served_candidates
