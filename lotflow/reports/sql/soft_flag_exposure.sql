-- uses: plan_moves_guarded
WITH warnings AS (
    SELECT sku_number, sku_source, branch_code AS source_branch, lot_number, inventory_location_code,
           bool_or(COLUMNS('^(compliance|lot_status|eo_reserve|intransit)_soft_flag$') IS NOT DISTINCT FROM 1)
    FROM supply_lots GROUP BY ALL
)
SELECT source_branch, name AS flag_name, count(*) FILTER (value) AS flagged_moves,
       coalesce(sum(optimized_move_qty) FILTER (value), 0) AS flagged_qty,
       flagged_qty / sum(optimized_move_qty) AS flagged_share
FROM plan_moves_guarded JOIN (UNPIVOT warnings ON COLUMNS('_soft_flag$'))
     USING (sku_number, sku_source, source_branch, lot_number, inventory_location_code)
GROUP BY source_branch, name
