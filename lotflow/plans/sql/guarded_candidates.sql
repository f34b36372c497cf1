-- uses: model_rows
WITH model AS (SELECT 0 AS scenario, * FROM model_rows)
SELECT * FROM (
    -- include: guard_capacities
)
