-- uses: analysis_rows, plan_moves
SELECT *
FROM analysis_rows LEFT JOIN (
    SELECT * RENAME (
        source_candidate_score AS move_source_candidate_score,
        destination_candidate_score AS move_destination_candidate_score,
        active_lane_flag AS move_active_lane_flag,
        destination_candidate_score_adjusted AS move_destination_candidate_score_adjusted
    ) FROM plan_moves
) ON sku_number = source_sku_number AND source_branch = source_branch_code AND lot_number = source_lot_number
 AND inventory_location_code = source_inventory_location_code AND destination_branch = destination_branch_code
