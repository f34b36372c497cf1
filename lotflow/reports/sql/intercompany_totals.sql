-- uses: plan_moves_guarded
WITH senders AS (
    SELECT sku_number, sku_source, branch_code AS source_branch, min(company_code) AS source_company
    FROM supply_lots GROUP BY ALL
), receivers AS (
    SELECT sku_number, sku_source, branch_code AS destination_branch, min(company_code) AS destination_company
    FROM branch_demand GROUP BY ALL
)
SELECT CASE WHEN grouping(source_company) = 0 THEN if(grouping(destination_company) = 0, 'pair', 'source')
            ELSE if(grouping(destination_company) = 0, 'destination', 'all') END AS total_level,
       source_company, destination_company, count(*) AS move_count,
       count(DISTINCT (sku_number, sku_source)) AS item_count,
       sum(optimized_move_qty) AS moved_qty, sum(optimized_move_qty * coalesce(unit_cost_pmar_amount, 0)) AS moved_value
FROM plan_moves_guarded
JOIN senders USING (sku_number, sku_source, source_branch)
JOIN receivers USING (sku_number, sku_source, destination_branch)
GROUP BY CUBE (source_company, destination_company)
HAVING move_count > 0
