-- uses: prepared_demand, item_flows
WITH inbound AS (
    SELECT sku_number, sku_source, destination_branch AS branch_code, sum(flow_qty) AS qty_in
    FROM item_flows GROUP BY ALL
), outbound AS (
    SELECT sku_number, sku_source, source_branch AS branch_code, sum(flow_qty) AS sent FROM item_flows GROUP BY ALL
), stock AS (
    SELECT sku_number, sku_source, branch_code, coalesce(max(available_quantity), 0) AS available_before,
           max(weekly_usage) AS weekly, max(weeks_of_usage_target) AS target
    FROM prepared_demand GROUP BY ALL
)
SELECT sku_number, sku_source, branch_code, available_before, qty_in, coalesce(sent, 0) AS qty_out,
       available_before + qty_in - qty_out AS available_after,
       if(weekly > 0, available_before / weekly, NULL) AS weeks_before,
       if(weekly > 0, available_after / weekly, NULL) AS weeks_after, weeks_after >= target - 1e-6 AS reaches_target
FROM inbound JOIN stock USING (sku_number, sku_source, branch_code)
LEFT JOIN outbound USING (sku_number, sku_source, branch_code)
