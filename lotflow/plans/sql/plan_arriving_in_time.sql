-- uses: guarded_candidates
WITH routes AS (
    SELECT source_branch, destination_branch,
           ceil(median((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6) / 24)::BIGINT AS usual_days
    FROM transfer_orders
    WHERE delivered_at > shipped_at AND epoch_us(delivered_at) < epoch_us(TIMESTAMP '2025-06-30')
    GROUP BY ALL
), queue AS (
    SELECT *, coalesce(usual_days, 7) AS transit_days, stated_days - transit_days AS days_on_arrival
    FROM guarded_candidates LEFT JOIN routes USING (source_branch, destination_branch)
    WHERE days_on_arrival IS NULL OR days_on_arrival >= 30
)
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch,
       optimized_move_qty, transit_days, days_on_arrival
FROM (
    -- include: serve_in_turn
)
WHERE optimized_move_qty > 0
