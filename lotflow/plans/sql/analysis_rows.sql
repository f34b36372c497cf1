-- uses: scored_candidates
SELECT sku_number AS source_sku_number,
       * EXCLUDE (sku_number, sku_source, from_branch, to_branch, effective_from, effective_thru)
FROM scored_candidates
