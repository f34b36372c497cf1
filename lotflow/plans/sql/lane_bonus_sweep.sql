-- uses: model_rows
WITH model AS (
    SELECT * REPLACE (destination_candidate_score + scenario * active_lane_flag AS destination_candidate_score_adjusted)
    FROM (SELECT unnest([0, 0.5, 1, 2, 5]::DOUBLE[]) AS scenario, * FROM model_rows)
), queue AS (
    -- include: guard_capacities
), served AS (
    -- include: serve_in_turn
)
SELECT lane_bonus, count(scenario) AS move_count, coalesce(sum(optimized_move_qty), 0) AS moved_qty,
       coalesce(sum(optimized_move_qty) FILTER (active_lane_flag = 1), 0) AS on_lane_qty,
       count(DISTINCT (source_branch, destination_branch)) FILTER (scenario IS NOT NULL) AS pair_count,
       coalesce(sum(optimized_move_qty * destination_candidate_score), 0) AS score_qty
FROM (SELECT unnest([0, 0.5, 1, 2, 5]::DOUBLE[]) AS lane_bonus)
LEFT JOIN served ON scenario = lane_bonus AND optimized_move_qty > 0
GROUP BY lane_bonus
