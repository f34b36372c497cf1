-- uses: distinct_lanes
SELECT * FROM distinct_lanes
WHERE effective_from <= DATE '2025-06-30' AND (effective_thru IS NULL OR effective_thru > DATE '2025-06-30')
