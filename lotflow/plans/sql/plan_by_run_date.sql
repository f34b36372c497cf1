-- uses: model_rows, distinct_lanes
WITH flagged AS (
    SELECT * REPLACE (EXISTS (
        FROM distinct_lanes
        WHERE from_branch = source_branch AND to_branch = destination_branch
          AND effective_from <= scenario AND (effective_thru IS NULL OR effective_thru > scenario)
    )::INT AS active_lane_flag)
    FROM (SELECT unnest(['2025-06-29', '2025-06-30', '2025-07-01', '2025-12-31']::DATE[]) AS scenario, *
          FROM model_rows)
), model AS (
    SELECT * REPLACE (destination_candidate_score + active_lane_flag AS destination_candidate_score_adjusted)
    FROM flagged
), queue AS (
    -- include: guard_capacities
)
SELECT scenario AS run_date, sku_number, sku_source, source_branch, lot_number, inventory_location_code,
       destination_branch, optimized_move_qty, active_lane_flag
FROM (
    -- include: serve_in_turn
)
WHERE optimized_move_qty > 0
