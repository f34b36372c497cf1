-- uses: trimmed_lanes
SELECT * FROM trimmed_lanes WHERE from_branch IS NOT NULL AND to_branch IS NOT NULL AND effective_from IS NOT NULL
