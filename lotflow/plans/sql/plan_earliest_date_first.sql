-- uses: guarded_candidates
WITH queue AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY stated_days NULLS LAST, priority_rank) AS turn)
    FROM guarded_candidates WHERE stated_days IS NULL OR stated_days >= 0
)
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       optimized_move_qty, stated_days AS days_to_dnsa
FROM (
    -- include: serve_in_turn
)
WHERE optimized_move_qty > 0
