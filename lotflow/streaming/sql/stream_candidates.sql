-- uses: distinct_supply_changes, prepared_demand, active_lanes
WITH lots AS (
    SELECT struct_pack(change_id, changed_at) AS scenario, * FROM distinct_supply_changes WHERE change_type <> 'delete'
), needs AS (FROM prepared_demand), lanes AS (FROM active_lanes)
SELECT scenario.*, * EXCLUDE (scenario) FROM (
    -- include: pair_and_score
)
