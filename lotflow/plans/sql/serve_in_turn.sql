-- The rows of `queue`, served by `turn` per `scenario` and item, with their remainders and amounts.
-- Each step finds a plan's next row that takes something, and charges it to the rows behind it.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *,
        dense_rank() OVER (ORDER BY scenario, sku_number, sku_source) AS plan_id,
        dense_rank() OVER (ORDER BY source_branch, lot_number, inventory_location_code) AS lot_id,
        dense_rank() OVER (ORDER BY source_branch) AS source_id,
        dense_rank() OVER (ORDER BY destination_branch) AS destination_id
    FROM queue
), waiting AS (
    SELECT plan_id, turn, lot_id, source_id, destination_id, minimum, lot_capacity AS lot_left,
           source_capacity AS source_left, destination_capacity AS destination_left, false AS is_served
    FROM numbered
    UNION ALL
    SELECT plan_id, turn, lot_id, source_id, destination_id, minimum,
           lot_left - if(turn > next_turn AND lot_id = next_lot, taken, 0),
           source_left - if(turn > next_turn AND source_id = next_source, taken, 0),
           destination_left - if(turn > next_turn AND destination_id = next_destination, taken, 0),
           coalesce(turn <= next_turn, true)
    FROM waiting LEFT JOIN (
        SELECT plan_id, min(turn) AS next_turn, arg_min(lot_id, turn) AS next_lot,
               arg_min(source_id, turn) AS next_source, arg_min(destination_id, turn) AS next_destination,
               arg_min(amount, turn) AS taken
        FROM (SELECT *, least(lot_left, source_left, destination_left) AS amount FROM waiting)
        WHERE NOT is_served AND amount <> 0 AND amount >= minimum
        GROUP BY plan_id
    ) USING (plan_id)
    WHERE NOT is_served
)
SELECT numbered.*, lot_left, source_left, destination_left,
       least(lot_left, source_left, destination_left) AS amount,
       if(amount >= numbered.minimum, amount, 0) AS optimized_move_qty
FROM numbered JOIN waiting USING (plan_id, turn)
WHERE is_served
