-- The model rows of the tables `lots`, `needs` and `lanes`. Each lot carries a `scenario` along.
SELECT lots.scenario, lots.sku_number, lots.sku_source, lots.branch_code AS source_branch, lot_number,
       inventory_location_code, unit_cost_pmar_amount, needs.branch_code AS destination_branch, days_to_dnsa,
       lots.candidate_score AS source_candidate_score,
       needs.candidate_score AS destination_candidate_score,
       (from_branch IS NOT NULL)::INT AS active_lane_flag,
       needs.candidate_score + active_lane_flag AS destination_candidate_score_adjusted,
       least(net_available_after_unallocated_so, max_available_to_move) AS feasible_move_qty_row,
       max_available_to_move, max_available_to_receive
FROM lots
JOIN needs ON lots.sku_number = needs.sku_number AND lots.sku_source = needs.sku_source
          AND lots.branch_code <> needs.branch_code
LEFT JOIN lanes ON from_branch = lots.branch_code AND to_branch = needs.branch_code
