-- uses: distinct_supply_changes
WITH marked AS (
    SELECT *, change_type <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY sku_number, sku_source, branch_code, lot_number, inventory_location_code
        ORDER BY changed_at DESC, change_id DESC
    ) AS is_live
    FROM distinct_supply_changes WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL AND branch_code IS NOT NULL
)
SELECT sku_number, sku_source, branch_code, count(*) FILTER (is_live) AS live_lots,
       coalesce(sum(net_available_after_unallocated_so) FILTER (is_live), 0) AS net_qty,
       min(days_to_dnsa) FILTER (is_live) AS least_days, count(*) AS change_count, max(changed_at) AS last_changed_at
FROM marked GROUP BY ALL
