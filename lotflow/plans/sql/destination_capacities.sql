-- uses: resolved_candidates
SELECT sku_number, sku_source, destination_branch, destination_capacity AS capacity,
       count(DISTINCT max_available_to_receive) AS distinct_values
FROM resolved_candidates GROUP BY ALL
