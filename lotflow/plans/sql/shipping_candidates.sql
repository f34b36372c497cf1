-- uses: move_report
SELECT source_sku_number, source_branch_code, source_lot_number, source_inventory_location_code,
       destination_branch_code, optimized_move_qty, optimized_row_count_by_sku_branch
FROM move_report
