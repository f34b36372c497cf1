-- uses: plan_moves_guarded
SELECT sku_number, sku_source, source_branch, destination_branch, sum(optimized_move_qty) AS flow_qty
FROM plan_moves_guarded GROUP BY ALL
