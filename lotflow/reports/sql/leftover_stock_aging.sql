-- uses: feasible_quantities, plan_moves_guarded
WITH lots AS (
    SELECT sku_number, sku_source, branch_code, lot_number, inventory_location_code,
           greatest(max(feasible_move_qty_row), 0) AS stock, coalesce(max(unit_cost_pmar_amount), 0) AS cost,
           min(days_to_dnsa) AS days_left
    FROM feasible_quantities
    WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL AND branch_code IS NOT NULL GROUP BY ALL
), planned AS (
    SELECT sku_number, sku_source, source_branch AS branch_code, lot_number, inventory_location_code,
           sum(optimized_move_qty) AS moved
    FROM plan_moves_guarded GROUP BY ALL
)
SELECT branch_code,
       CASE WHEN days_left IS NULL THEN 'unknown' WHEN days_left < 0 THEN 'past' WHEN days_left < 90 THEN 'under_90'
            WHEN days_left < 365 THEN 'under_365' ELSE 'later' END AS age_band,
       count(*) AS lot_count, sum(stock) AS stock_qty, coalesce(sum(moved), 0) AS moved_qty,
       stock_qty - moved_qty AS leftover_qty, sum((stock - coalesce(moved, 0)) * cost) AS leftover_value
FROM lots LEFT JOIN planned USING (sku_number, sku_source, branch_code, lot_number, inventory_location_code)
GROUP BY branch_code, age_band
