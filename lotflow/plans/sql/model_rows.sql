-- uses: feasible_quantities, prepared_demand, active_lanes
WITH lots AS (SELECT 0 AS scenario, * FROM feasible_quantities),
     needs AS (FROM prepared_demand),
     lanes AS (FROM active_lanes)
SELECT * EXCLUDE (scenario) FROM (
    -- include: pair_and_score
)
