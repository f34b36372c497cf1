-- uses: plan_moves_guarded, distinct_lanes, active_lanes
WITH pairs AS (
    SELECT source_branch, destination_branch, count(*) AS move_count,
           count(DISTINCT (sku_number, sku_source)) AS item_count, sum(optimized_move_qty) AS moved_qty
    FROM plan_moves_guarded WHERE active_lane_flag = 0 GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY moved_qty DESC) AS volume_rank,
       (SELECT CASE WHEN bool_or(effective_from > DATE '2025-06-30') THEN 'upcoming'
                    WHEN count(*) > 0 THEN 'ended' ELSE 'never' END
        FROM distinct_lanes WHERE from_branch = source_branch AND to_branch = destination_branch) AS lane_state,
       EXISTS (FROM active_lanes WHERE from_branch = destination_branch AND to_branch = source_branch) AS reverse_active
FROM pairs
