-- uses: distinct_lanes
WITH flagged AS (
    SELECT source_branch, decision, EXISTS (
               FROM distinct_lanes
               WHERE from_branch = source_branch AND to_branch = destination_branch
                 AND effective_from <= run_date AND (effective_thru IS NULL OR effective_thru > run_date)
           )::INT AS active_lane_flag,
           if(delivered_at > shipped_at, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6, NULL) AS transit
    FROM transfer_orders
)
SELECT source_branch, active_lane_flag, count(*) AS order_count,
       count(*) FILTER (decision = 'accepted') AS accepted_count,
       count(*) FILTER (decision = 'rejected') AS rejected_count,
       accepted_count / nullif(accepted_count + rejected_count, 0) AS acceptance_rate,
       count(transit) AS timed_count, median(transit) AS median_transit_hours
FROM flagged GROUP BY source_branch, active_lane_flag
