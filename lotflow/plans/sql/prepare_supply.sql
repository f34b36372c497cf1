-- The supply rows with their numbers read, and how much of each lot can move.
WITH parsed AS (
    SELECT COLUMNS(lambda name: name NOT SIMILAR TO 'unit_cost.*|days_to_dnsa|net_available.*'),
           try_cast(regexp_extract(
               COLUMNS('^(unit_cost.*|days_to_dnsa|net_available.*)$'),
               '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))\s*$', 1) AS DOUBLE)
    FROM supply_lots
), cleaned AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR ILIKE '%nan' THEN NULL ELSE COLUMNS(*) END
    FROM parsed
)
SELECT *, least(net_available_after_unallocated_so, max_available_to_move) AS feasible_move_qty_row FROM cleaned
