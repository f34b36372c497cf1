-- uses: adjusted_scores
SELECT * EXCLUDE (destination_candidate_score, destination_candidate_score_adjusted) FROM adjusted_scores
