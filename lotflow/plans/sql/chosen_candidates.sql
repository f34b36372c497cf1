-- uses: allocated_candidates
SELECT * FROM allocated_candidates WHERE optimized_move_qty > 0
