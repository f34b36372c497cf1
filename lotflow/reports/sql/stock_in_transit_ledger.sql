WITH shipments AS (
    SELECT destination_branch, ordered_qty,
           make_timestamp(epoch_us(shipped_at))::DATE AS left_on,
           make_timestamp(epoch_us(delivered_at))::DATE AS arrived_on,
           if(isfinite(delivered_qty), delivered_qty, ordered_qty) AS arrived_qty,
           if(isfinite(unit_cost_pmar_amount), unit_cost_pmar_amount, 0) AS cost
    FROM transfer_orders
    WHERE shipped_at IS NOT NULL AND isfinite(ordered_qty) AND ordered_qty > 0
      AND (delivered_at < shipped_at) IS NOT TRUE
), days AS (
    SELECT *, left_on <= ledger_date AND (arrived_on <= ledger_date) IS NOT TRUE AS on_the_road
    FROM shipments, (SELECT range::DATE AS ledger_date FROM range(DATE '2024-07-01', DATE '2025-06-30', INTERVAL 1 DAY))
)
SELECT destination_branch, ledger_date,
       sum(if(left_on = ledger_date, ordered_qty, 0)) AS shipped_qty,
       sum(if(arrived_on = ledger_date, arrived_qty, 0)) AS received_qty,
       sum(if(arrived_on = ledger_date, ordered_qty - arrived_qty, 0)) AS lost_qty,
       count(*) FILTER (on_the_road) AS transit_orders,
       sum(if(on_the_road, ordered_qty, 0)) AS transit_qty,
       sum(if(on_the_road, ordered_qty * cost, 0)) AS transit_value,
       min(left_on) FILTER (on_the_road) AS oldest_shipped_on
FROM days
GROUP BY ALL
