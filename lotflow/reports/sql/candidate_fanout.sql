-- uses: model_rows
SELECT sku_number, sku_source, count(*) FILTER (origin = 'supply') AS supply_rows,
       count(*) FILTER (origin = 'demand') AS demand_rows, count(*) FILTER (origin = 'model') AS candidate_rows,
       count(*) FILTER (flag = 1) AS on_lane_rows,
       candidate_rows / greatest(sum(candidate_rows) OVER (), 1) AS candidate_share
FROM (
    SELECT sku_number, sku_source, 'supply' AS origin, 0 AS flag FROM supply_lots
    UNION ALL SELECT sku_number, sku_source, 'demand', 0 FROM branch_demand
    UNION ALL SELECT sku_number, sku_source, 'model', active_lane_flag FROM model_rows
)
WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL
GROUP BY sku_number, sku_source
