WITH positions AS (
    SELECT side, sku_number, sku_source, branch_code, count(*) AS row_count,
           max(stated) FILTER (NOT isnan(stated)) AS capacity
    FROM (
        SELECT 'supply' AS side, sku_number, sku_source, branch_code, max_available_to_move AS stated FROM supply_lots
        UNION ALL SELECT 'demand', sku_number, sku_source, branch_code, max_available_to_receive FROM branch_demand
    )
    WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL AND branch_code IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, CASE WHEN bool_or(other.sku_source = own.sku_source) THEN 'own_branch_only'
                   WHEN count(other.side) > 0 THEN 'other_source_only' ELSE 'sku_absent' END AS reason
FROM positions own LEFT JOIN positions other ON other.sku_number = own.sku_number AND other.side <> own.side
GROUP BY ALL
HAVING bool_or(other.sku_source = own.sku_source AND other.branch_code <> own.branch_code) IS NOT TRUE
