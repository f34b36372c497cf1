-- uses: priority_order, ranked_candidates, plan_moves_guarded
WITH first_rows AS (
    SELECT DISTINCT ON (sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch)
           priority_order.*, active_lane_flag
    FROM priority_order JOIN (SELECT sku_number, sku_source, priority_rank, active_lane_flag FROM ranked_candidates)
         USING (sku_number, sku_source, priority_rank)
    ORDER BY priority_rank
)
SELECT first_rows.*, optimized_move_qty,
       count(optimized_move_qty) OVER (PARTITION BY sku_number, sku_source, source_branch) AS move_count
FROM first_rows LEFT JOIN plan_moves_guarded
     USING (sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch)
QUALIFY move_count > 0
