-- uses: prepared_demand, destination_capacities, item_flows
WITH listed AS (
    SELECT sku_number, sku_source, branch_code AS destination_branch, max(max_available_to_receive) AS stated
    FROM prepared_demand
    WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL AND branch_code IS NOT NULL GROUP BY ALL
), received AS (
    SELECT sku_number, sku_source, destination_branch, sum(flow_qty) AS qty, count(*) AS senders
    FROM item_flows GROUP BY ALL
)
SELECT sku_number, sku_source, destination_branch AS branch_code, coalesce(capacity, stated) AS need_qty,
       coalesce(qty, 0) AS received_qty, need_qty - received_qty AS shortfall_qty, received_qty / need_qty AS fill_rate,
       coalesce(senders, 0) AS sender_count,
       CASE WHEN capacity IS NULL THEN 'no_candidate' WHEN qty IS NULL THEN 'unserved'
            WHEN shortfall_qty = 0 THEN 'filled' ELSE 'partial' END AS status
FROM listed
LEFT JOIN destination_capacities USING (sku_number, sku_source, destination_branch)
LEFT JOIN received USING (sku_number, sku_source, destination_branch)
WHERE need_qty > 0
