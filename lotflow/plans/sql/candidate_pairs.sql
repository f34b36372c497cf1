-- uses: feasible_quantities, prepared_demand
SELECT *
FROM (SELECT sku_number, sku_source, COLUMNS(* EXCLUDE (sku_number, sku_source)) AS "source_\0"
      FROM feasible_quantities)
JOIN (
    SELECT sku_number, sku_source, branch_code AS destination_branch_code,
           candidate_score AS destination_candidate_score,
           max_available_to_receive AS destination_max_available_to_receive
    FROM prepared_demand
) USING (sku_number, sku_source)
WHERE source_branch_code <> destination_branch_code
