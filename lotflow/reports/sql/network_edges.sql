-- uses: active_lanes
SELECT DISTINCT from_branch, to_branch FROM active_lanes WHERE from_branch <> '' AND to_branch <> ''
