WITH numbers AS (
    SELECT *, try_cast(regexp_extract(
        COLUMNS('^(unit_cost|days|net)_.*'),
        '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))\s*$', 1) AS DOUBLE) AS "\1"
    FROM supply_lots
), dates AS (
    SELECT *, try_cast(regexp_extract(COLUMNS('^effective_(.*)'), '(?s)^ *(\d{4}-\d\d-\d\d)([ T].*)?$', 1) AS DATE)
              AS "\1_day"
    FROM supply_lanes
), counted AS (
    SELECT 'supply_lots' AS table_name, count(*) AS total_rows,
        count(*) FILTER (sku_number IS NULL OR sku_source IS NULL OR branch_code IS NULL) AS missing_key,
        count(*) FILTER (branch_code LIKE ' %' OR branch_code LIKE '% ') AS padded_code,
        count(*) FILTER (net < 0 OR max_available_to_move < 0) AS negative_capacity,
        count(*) FILTER (lot_number IS NULL OR inventory_location_code IS NULL) AS missing_lot,
        count(*) FILTER (unit_cost_pmar_amount IS NOT NULL AND unit_cost IS NULL
                         OR days_to_dnsa IS NOT NULL AND days IS NULL
                         OR net_available_after_unallocated_so IS NOT NULL AND net IS NULL) AS bad_number
    FROM numbers
    UNION ALL BY NAME
    SELECT 'branch_demand' AS table_name, count(*) AS total_rows,
        count(*) FILTER (sku_number IS NULL OR sku_source IS NULL OR branch_code IS NULL) AS missing_key,
        count(*) FILTER (branch_code LIKE ' %' OR branch_code LIKE '% ') AS padded_code,
        count(*) FILTER (max_available_to_receive < 0) AS negative_capacity
    FROM branch_demand
    UNION ALL BY NAME
    SELECT 'supply_lanes' AS table_name, count(*) AS total_rows,
        count(*) FILTER (from_branch IS NULL OR to_branch IS NULL OR effective_from IS NULL) AS missing_key,
        count(*) FILTER (effective_from IS NOT NULL AND from_day IS NULL
                         OR effective_thru IS NOT NULL AND thru_day IS NULL) AS bad_date,
        count(*) FILTER (thru_day <= from_day) AS empty_period
    FROM dates
)
SELECT table_name, name AS rule_name, value AS failed_rows, total_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, total_rows)))
