-- The rows of `model`, zero-filled and ranked per `scenario` and item, with their three capacities.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(days_to_dnsa, 0) AS days_to_dnsa,
        coalesce(source_candidate_score, 0) AS source_candidate_score,
        coalesce(destination_candidate_score_adjusted, 0) AS destination_candidate_score_adjusted,
        coalesce(feasible_move_qty_row, 0) AS feasible_move_qty_row,
        coalesce(max_available_to_move, 0) AS max_available_to_move,
        coalesce(max_available_to_receive, 0) AS max_available_to_receive
    ), days_to_dnsa AS stated_days, (scenario, sku_number, sku_source) AS plan
    FROM model
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY plan
        ORDER BY days_to_dnsa DESC, source_candidate_score DESC, destination_candidate_score_adjusted DESC,
                 source_branch, lot_number, inventory_location_code, destination_branch, unit_cost_pmar_amount,
                 destination_candidate_score, feasible_move_qty_row, max_available_to_move, max_available_to_receive
    ) AS priority_rank
    FROM filled
), first_seen AS (
    SELECT *,
        min(priority_rank) OVER (
            PARTITION BY plan, source_branch, lot_number, inventory_location_code, feasible_move_qty_row) AS lot_seen,
        min(priority_rank) OVER (PARTITION BY plan, source_branch, max_available_to_move) AS source_seen,
        min(priority_rank) OVER (PARTITION BY plan, destination_branch, max_available_to_receive) AS destination_seen
    FROM ranked
)
SELECT * EXCLUDE (plan, lot_seen, source_seen, destination_seen),
    if(lot_number IS NULL OR inventory_location_code IS NULL, 0, arg_max(feasible_move_qty_row, lot_seen)
        OVER (PARTITION BY plan, source_branch, lot_number, inventory_location_code)) AS lot_capacity,
    arg_max(max_available_to_move, source_seen) OVER (PARTITION BY plan, source_branch) AS source_capacity,
    arg_max(max_available_to_receive, destination_seen)
        OVER (PARTITION BY plan, destination_branch) AS destination_capacity
FROM first_seen
