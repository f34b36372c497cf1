-- The rows of `model` as a queue for a guarded plan: ranked, with no capacity below 0.
SELECT * REPLACE (
    greatest(lot_capacity, 0) AS lot_capacity,
    greatest(source_capacity, 0) AS source_capacity,
    greatest(destination_capacity, 0) AS destination_capacity
), priority_rank AS turn, 0::DOUBLE AS minimum
FROM (
    -- include: rank_and_resolve
)
