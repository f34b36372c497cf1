-- uses: replan_changed_items
SELECT * EXCLUDE (replanned)
FROM replan_changed_items LEFT JOIN (
    SELECT sku_number, sku_source, max(changed_at) AS plan_as_of
    FROM (FROM supply_changes UNION ALL BY NAME FROM demand_changes) GROUP BY ALL
) USING (sku_number, sku_source)
