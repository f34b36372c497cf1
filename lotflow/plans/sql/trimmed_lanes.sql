SELECT trim(from_branch, ' ') AS from_branch, trim(to_branch, ' ') AS to_branch,
       try_cast(regexp_extract(COLUMNS('^effective_'), '(?s)^ *(\d{4}-\d\d-\d\d)([ T].*)?$', 1) AS DATE)
FROM supply_lanes
