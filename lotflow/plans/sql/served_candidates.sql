-- uses: resolved_candidates
WITH queue AS (SELECT *, priority_rank AS turn, '-inf'::DOUBLE AS minimum FROM resolved_candidates)
SELECT * FROM (
    -- include: serve_in_turn
)
