-- uses: supply_upsert, prepared_demand, distinct_demand_changes, active_lanes
WITH lots AS (
    SELECT 0 AS scenario, * FROM supply_upsert
), needs AS (
    SELECT * FROM (FROM prepared_demand UNION ALL BY NAME FROM distinct_demand_changes)
    QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = rank() OVER (
        PARTITION BY sku_number, sku_source, branch_code ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
), lanes AS (
    FROM active_lanes
), model AS (
    -- include: pair_and_score
), queue AS (
    -- include: guard_capacities
), changed AS (
    SELECT sku_number AS sku, sku_source AS origin FROM supply_changes
    UNION SELECT sku_number, sku_source FROM demand_changes
)
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       optimized_move_qty, EXISTS (FROM changed WHERE sku = sku_number AND origin = sku_source) AS replanned
FROM (
    -- include: serve_in_turn
)
WHERE optimized_move_qty > 0
