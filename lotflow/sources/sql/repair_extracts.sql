-- uses: prepare_supply, prepared_demand
WITH given AS (
    SELECT 'supply_lots' AS table_name, sku_number, sku_source AS source, branch_code AS branch, lot_number,
           inventory_location_code, candidate_score AS score, net_available_after_unallocated_so AS net,
           max_available_to_move AS stated
    FROM prepare_supply WHERE lot_number <> '' AND inventory_location_code <> ''
    UNION ALL
    SELECT 'branch_demand', sku_number, sku_source, branch_code, NULL, NULL, candidate_score, NULL,
           max_available_to_receive
    FROM prepared_demand
), mended AS (
    SELECT *,
        translate(trim(source, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sku_source,
        translate(trim(branch, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS branch_code
    FROM given
)
SELECT table_name, sku_number, sku_source, branch_code, lot_number, inventory_location_code, count(*) AS row_count,
       count(*) FILTER (source <> sku_source OR branch <> branch_code) AS repaired_rows,
       min(score) AS candidate_score, min(net) AS net_available_after_unallocated_so,
       min(min(stated)) OVER (PARTITION BY table_name, sku_number, sku_source, branch_code) AS position_limit
FROM mended
WHERE sku_number IS NOT NULL AND sku_source <> '' AND branch_code <> ''
GROUP BY table_name, sku_number, sku_source, branch_code, lot_number, inventory_location_code
