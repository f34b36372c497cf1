-- uses: chosen_candidates
SELECT * FROM chosen_candidates
