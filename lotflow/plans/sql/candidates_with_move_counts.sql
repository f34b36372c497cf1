-- uses: candidates_with_moves
SELECT *, count(optimized_move_qty) OVER (PARTITION BY source_sku_number, source_branch_code)
          AS optimized_row_count_by_sku_branch
FROM candidates_with_moves
