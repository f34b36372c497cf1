-- uses: extract_cells
WITH per_column AS (
    SELECT table_name, row_key, column_name, count(*) AS row_count, count(DISTINCT version) AS version_count,
           count(DISTINCT [text]) > 1 AS differs
    FROM extract_cells GROUP BY ALL HAVING count(*) > 1
), per_key AS (
    SELECT table_name, row_key, row_count, version_count,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (differs), '') AS differing_columns
    FROM per_column GROUP BY ALL
)
SELECT table_name, row_key.*, row_count, version_count, differing_columns FROM per_key
