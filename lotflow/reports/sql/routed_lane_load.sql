-- uses: plan_moves_guarded, lane_shortest_routes
WITH legs AS (
    SELECT unnest(route[:-2]) AS leg_from, unnest(route[2:]) AS leg_to, leg_count, optimized_move_qty
    FROM plan_moves_guarded JOIN lane_shortest_routes ON from_branch = source_branch AND to_branch = destination_branch
)
SELECT leg_from AS from_branch, leg_to AS to_branch, true AS routed, count(*) AS move_count,
       sum(if(leg_count = 1, optimized_move_qty, 0)) AS direct_qty,
       sum(if(leg_count > 1, optimized_move_qty, 0)) AS relayed_qty
FROM legs GROUP BY ALL
UNION ALL
SELECT source_branch, destination_branch, false, count(*), sum(optimized_move_qty), 0
FROM plan_moves_guarded ANTI JOIN lane_shortest_routes ON from_branch = source_branch AND to_branch = destination_branch
GROUP BY source_branch, destination_branch
