-- uses: distinct_demand_changes
WITH moments AS (
    SELECT * FROM distinct_demand_changes
    WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL AND branch_code IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sku_number, sku_source, branch_code, changed_at)
), effective AS (
    SELECT * FROM moments
    WINDOW in_time AS (PARTITION BY sku_number, sku_source, branch_code ORDER BY changed_at)
    QUALIFY change_type = 'delete' OR lag(change_type, 1, 'delete') OVER in_time = 'delete'
         OR candidate_score IS DISTINCT FROM lag(candidate_score) OVER in_time
         OR max_available_to_receive IS DISTINCT FROM lag(max_available_to_receive) OVER in_time
)
SELECT sku_number, sku_source, branch_code, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY sku_number, sku_source, branch_code ORDER BY changed_at) AS valid_to,
       valid_to IS NULL AS is_current, change_id, candidate_score, max_available_to_receive
FROM effective
QUALIFY change_type <> 'delete'
