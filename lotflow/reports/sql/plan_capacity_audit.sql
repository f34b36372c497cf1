-- uses: starting_capacities, plan_moves
WITH drawn AS (
    SELECT 'lot' AS ledger, sku_number, sku_source, source_branch AS branch_code,
           [lot_number, inventory_location_code] AS lot, sum(optimized_move_qty) AS moved_qty
    FROM plan_moves GROUP BY ALL
    UNION ALL
    SELECT 'source', sku_number, sku_source, source_branch, [NULL, NULL], sum(optimized_move_qty)
    FROM plan_moves GROUP BY ALL
    UNION ALL
    SELECT 'destination', sku_number, sku_source, destination_branch, [NULL, NULL], sum(optimized_move_qty)
    FROM plan_moves GROUP BY ALL
), ledgers AS (
    SELECT *, [lot_number, inventory_location_code] AS lot,
           count(*) FILTER (capacity < 0) OVER (PARTITION BY sku_number, sku_source) AS negative_ledgers
    FROM starting_capacities
)
SELECT * EXCLUDE (lot, distinct_values), moved_qty - greatest(capacity, 0) AS excess_qty
FROM ledgers JOIN drawn USING (ledger, sku_number, sku_source, branch_code, lot)
WHERE excess_qty > 1e-6
