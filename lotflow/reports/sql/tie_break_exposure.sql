-- uses: guarded_candidates, plan_moves_guarded
WITH queue AS (
    SELECT * REPLACE (row_number() OVER (
        ORDER BY days_to_dnsa DESC, source_candidate_score DESC, destination_candidate_score_adjusted DESC,
                 priority_rank DESC
    ) AS turn)
    FROM guarded_candidates
), other_plan AS (
    SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
           optimized_move_qty AS other_qty
    FROM (
        -- include: serve_in_turn
    )
    WHERE optimized_move_qty > 0
)
SELECT sku_number, sku_source, sum(optimized_move_qty) AS planned_qty, sum(other_qty) AS reversed_qty,
       sum(least(coalesce(optimized_move_qty, 0), coalesce(other_qty, 0))) AS firm_qty,
       1 - firm_qty / planned_qty AS tied_share
FROM plan_moves_guarded FULL JOIN other_plan
USING (sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch)
GROUP BY sku_number, sku_source
