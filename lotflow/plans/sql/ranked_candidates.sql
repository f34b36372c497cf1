-- uses: resolved_candidates
SELECT * EXCLUDE (scenario, stated_days, lot_capacity, source_capacity, destination_capacity) FROM resolved_candidates
