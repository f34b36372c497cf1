-- uses: distinct_supply_changes, distinct_demand_changes, prepared_demand
WITH stated AS (
    SELECT sku_number, sku_source, branch_code, changed_at, change_id,
           if(change_type = 'delete', 0, max_available_to_receive) AS need
    FROM distinct_demand_changes
    UNION ALL
    SELECT sku_number, sku_source, branch_code, NULL, NULL, max(max_available_to_receive)
    FROM prepared_demand GROUP BY sku_number, sku_source, branch_code
), latest AS (
    SELECT lots.change_id, stated.branch_code, need
    FROM distinct_supply_changes lots
    LEFT JOIN stated ON stated.sku_number = lots.sku_number AND stated.sku_source = lots.sku_source
          AND stated.branch_code <> lots.branch_code AND coalesce(stated.changed_at <= lots.changed_at, true)
    WHERE change_type <> 'delete'
      AND lots.sku_number IS NOT NULL AND lots.sku_source IS NOT NULL AND lots.branch_code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lots.change_id, stated.branch_code
        ORDER BY stated.changed_at DESC NULLS LAST, stated.change_id DESC
    )
)
SELECT change_id, coalesce(sum(need) FILTER (need > 0), 0) AS open_need_qty,
       count(*) FILTER (need > 0) AS needing_branches,
       first(branch_code ORDER BY need DESC, branch_code) FILTER (need > 0) AS top_branch
FROM latest GROUP BY change_id
