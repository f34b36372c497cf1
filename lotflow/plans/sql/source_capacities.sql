-- uses: resolved_candidates
SELECT sku_number, sku_source, source_branch, source_capacity AS capacity,
       count(DISTINCT max_available_to_move) AS distinct_values
FROM resolved_candidates GROUP BY ALL
