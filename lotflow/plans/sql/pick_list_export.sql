-- uses: plan_moves_guarded
SELECT source_branch, destination_branch,
       row_number() OVER (shipment ORDER BY inventory_location_code, sku_number, sku_source, lot_number) AS line_no,
       inventory_location_code, sku_number, sku_source, lot_number, optimized_move_qty AS pick_qty,
       optimized_move_qty * unit_cost_pmar_amount AS line_value,
       count(*) OVER shipment AS shipment_lines, sum(optimized_move_qty) OVER shipment AS shipment_qty
FROM plan_moves_guarded
WINDOW shipment AS (PARTITION BY source_branch, destination_branch)
