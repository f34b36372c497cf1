-- uses: lane_period_merge, plan_moves_guarded
WITH ending AS (
    SELECT from_branch AS source_branch, to_branch AS destination_branch, effective_thru AS lane_ends_on,
           (effective_thru - DATE '2025-06-30')::INT AS days_left,
           lead(effective_from) OVER (PARTITION BY from_branch, to_branch ORDER BY effective_from) AS reopens_on
    FROM lane_period_merge
    QUALIFY effective_from <= DATE '2025-06-30' AND days_left BETWEEN 1 AND 90
)
SELECT ending.*, count(*) AS move_count, sum(optimized_move_qty) AS moved_qty
FROM ending JOIN plan_moves_guarded USING (source_branch, destination_branch) GROUP BY ALL
