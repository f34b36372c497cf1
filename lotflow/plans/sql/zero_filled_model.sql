-- uses: ranked_candidates
SELECT * EXCLUDE (priority_rank) FROM ranked_candidates
