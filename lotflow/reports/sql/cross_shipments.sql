-- uses: item_flows
WITH sent AS (
    SELECT there.sku_number, there.sku_source, there.source_branch AS branch_code, sum(there.flow_qty) AS sent_qty,
           sum(least(there.flow_qty, coalesce(back.flow_qty, 0))) AS swapped_qty
    FROM item_flows there
    LEFT JOIN item_flows back ON back.sku_number = there.sku_number AND back.sku_source = there.sku_source
          AND back.source_branch = there.destination_branch AND back.destination_branch = there.source_branch
    GROUP BY ALL
), received AS (
    SELECT sku_number, sku_source, destination_branch AS branch_code, sum(flow_qty) AS received_qty
    FROM item_flows GROUP BY ALL
)
SELECT *, least(sent_qty, received_qty) AS avoidable_qty
FROM sent JOIN received USING (sku_number, sku_source, branch_code)
