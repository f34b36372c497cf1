-- uses: plan_moves_guarded
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       optimized_move_qty, optimized_move_qty * unit_cost_pmar_amount AS move_value,
       row_number() OVER (
           PARTITION BY source_branch
           ORDER BY move_value DESC, sku_number, sku_source, lot_number, inventory_location_code, destination_branch
       )::INT AS value_rank,
       move_value / sum(move_value) OVER (PARTITION BY source_branch) AS branch_value_share
FROM plan_moves_guarded WHERE unit_cost_pmar_amount > 0
QUALIFY value_rank <= 10
