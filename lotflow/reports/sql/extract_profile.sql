-- uses: extract_cells
WITH listed AS (
    SELECT 'supply_lots' AS table_name, column_name FROM (DESCRIBE supply_lots)
    UNION ALL SELECT 'branch_demand', column_name FROM (DESCRIBE branch_demand)
), cells AS (
    SELECT *, if(type = 'DOUBLE' AND text ILIKE '%nan', NULL, text) AS present FROM extract_cells
)
SELECT table_name, column_name, count(row_id) AS row_count, count(row_id) - count(present) AS missing_count,
       count(DISTINCT present) AS distinct_count,
       min(try_cast(present AS DOUBLE)) FILTER (type NOT IN ('VARCHAR', 'DATE')) AS min_value,
       max(try_cast(present AS DOUBLE)) FILTER (type NOT IN ('VARCHAR', 'DATE')) AS max_value,
       (max(length(present)) FILTER (type = 'VARCHAR'))::INT AS max_length
FROM listed LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
