-- uses: candidates_with_move_counts
SELECT * FROM candidates_with_move_counts WHERE optimized_row_count_by_sku_branch > 0
