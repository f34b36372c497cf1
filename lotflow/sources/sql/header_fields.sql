-- uses: split_supply_lines, required_file_columns
SELECT *, column_name IN (FROM required_file_columns) AS is_required
FROM (
    SELECT *, replace(lower(spelling), ' ', '_') AS column_name
    FROM (
        SELECT file_id, len(fields) AS width, unnest(fields) AS spelling, generate_subscripts(fields, 1) AS place
        FROM split_supply_lines WHERE line_no = 1
    )
)
WHERE spelling <> ''
