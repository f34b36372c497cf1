-- uses: prepare_supply
SELECT sku_number, sku_source, branch_code, lot_number, inventory_location_code, unit_cost_pmar_amount, days_to_dnsa,
       net_available_after_unallocated_so, candidate_score, max_available_to_move, feasible_move_qty_row
FROM prepare_supply
