-- uses: header_fields
SELECT column_name, count(DISTINCT file_id) AS file_count, count(DISTINCT spelling) AS spelling_count,
       min(file_id) AS first_file_id, max(file_id) AS last_file_id, is_required
FROM header_fields GROUP BY ALL
