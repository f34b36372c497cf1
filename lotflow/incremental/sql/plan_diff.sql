-- uses: plan_moves_guarded, replan_changed_items
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       coalesce(earlier.optimized_move_qty, 0) AS old_qty, coalesce(later.optimized_move_qty, 0) AS new_qty,
       new_qty - old_qty AS delta_qty,
       CASE WHEN old_qty = 0 THEN 'added' WHEN new_qty = 0 THEN 'dropped'
            WHEN delta_qty > 0 THEN 'increased' ELSE 'decreased' END AS change_kind
FROM plan_moves_guarded earlier FULL JOIN replan_changed_items later
     USING (sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch)
WHERE abs(delta_qty) > 1e-6
