-- uses: prepare_supply, prepared_demand, plan_moves_guarded
WITH lots AS (
    SELECT sku_number, sku_source, branch_code AS source_branch, lot_number, inventory_location_code,
           min(days_to_dnsa) AS due, greatest(max(net_available_after_unallocated_so), 0) AS held
    FROM prepare_supply GROUP BY ALL HAVING isfinite(due) AND isfinite(held)
), moved AS (
    FROM plan_moves_guarded JOIN lots USING (sku_number, sku_source, source_branch, lot_number, inventory_location_code)
), stock AS (
    SELECT sku_number, sku_source, branch_code, due, sum(held) AS held_before,
           greatest(sum(held + shift), 0) AS held_after
    FROM (
        SELECT sku_number, sku_source, source_branch AS branch_code, due, held, 0 AS shift FROM lots
        UNION ALL SELECT sku_number, sku_source, source_branch, due, 0, -optimized_move_qty FROM moved
        UNION ALL SELECT sku_number, sku_source, destination_branch, due, 0, optimized_move_qty FROM moved
    ) GROUP BY ALL
), rates AS (
    SELECT sku_number, sku_source, branch_code, greatest(max(weekly_usage), 0) AS weekly_usage
    FROM (FROM prepare_supply UNION ALL BY NAME FROM prepared_demand) GROUP BY ALL
), excess AS (
    SELECT *, if(due > 0, weekly_usage * due / 7, 0) AS used,
           sum(held_before) OVER by_date - used AS excess_before, sum(held_after) OVER by_date - used AS excess_after
    FROM stock JOIN rates USING (sku_number, sku_source, branch_code)
    WINDOW by_date AS (PARTITION BY sku_number, sku_source, branch_code ORDER BY due)
)
SELECT sku_number, sku_source, branch_code, weekly_usage, greatest(max(excess_before), 0) AS at_risk_before,
       greatest(max(excess_after), 0) AS at_risk_after, at_risk_before - at_risk_after AS saved_qty
FROM excess GROUP BY sku_number, sku_source, branch_code, weekly_usage
HAVING at_risk_before > 0 OR at_risk_after > 0
