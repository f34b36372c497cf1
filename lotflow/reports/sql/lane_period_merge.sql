-- uses: distinct_lanes
-- A merged period starts where no period that began earlier reaches up to.
WITH periods AS (
    SELECT from_branch, to_branch, effective_from AS first_day, coalesce(effective_thru, 'infinity') AS end_day
    FROM distinct_lanes WHERE first_day < end_day
), starts AS (
    SELECT DISTINCT from_branch, to_branch, first_day FROM periods own
    WHERE NOT EXISTS (
        FROM periods
        WHERE from_branch = own.from_branch AND to_branch = own.to_branch
          AND first_day < own.first_day AND end_day >= own.first_day
    )
), merged AS (
    SELECT from_branch, to_branch, starts.first_day AS effective_from,
           nullif(max(end_day), 'infinity'::DATE) AS effective_thru, count(*) AS period_count
    FROM periods ASOF JOIN starts USING (from_branch, to_branch, first_day) GROUP BY ALL
)
SELECT *, (effective_from - lag(effective_thru) OVER (PARTITION BY from_branch, to_branch ORDER BY effective_from))::INT
          AS gap_days
FROM merged
