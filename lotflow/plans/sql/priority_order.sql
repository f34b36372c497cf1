-- uses: ranked_candidates
SELECT sku_number, sku_source, source_branch, lot_number, inventory_location_code, destination_branch, days_to_dnsa,
       source_candidate_score, destination_candidate_score_adjusted, priority_rank
FROM ranked_candidates
