-- uses: plan_moves, move_report
SELECT sku_number, source_branch, count(planned) AS planned_moves, coalesce(sum(planned), 0) AS planned_qty,
       count(reported) AS reported_moves, coalesce(sum(reported), 0) AS reported_qty,
       reported_qty - planned_qty AS difference_qty
FROM (
    SELECT sku_number, source_branch, optimized_move_qty AS planned, NULL AS reported FROM plan_moves
    UNION ALL SELECT source_sku_number, source_branch_code, NULL, optimized_move_qty FROM move_report
)
GROUP BY sku_number, source_branch
HAVING planned_moves <> reported_moves OR abs(difference_qty) > 1e-6
