-- uses: guarded_candidates
WITH open_orders AS (
    FROM transfer_orders
    WHERE decision = 'accepted' AND delivered_at IS NULL AND ordered_qty > 0 AND NOT isnan(ordered_qty)
), outbound AS (
    SELECT sku_number, sku_source, source_branch, sum(ordered_qty) AS unshipped
    FROM open_orders WHERE shipped_at IS NULL GROUP BY ALL
), inbound AS (
    SELECT sku_number, sku_source, destination_branch, sum(ordered_qty) AS expected FROM open_orders GROUP BY ALL
), queue AS (
    SELECT * REPLACE (
        greatest(source_capacity - coalesce(unshipped, 0), 0) AS source_capacity,
        greatest(destination_capacity - coalesce(expected, 0), 0) AS destination_capacity
    )
    FROM guarded_candidates
    LEFT JOIN outbound USING (sku_number, sku_source, source_branch)
    LEFT JOIN inbound USING (sku_number, sku_source, destination_branch)
)
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       optimized_move_qty
FROM (
    -- include: serve_in_turn
)
WHERE optimized_move_qty > 0
