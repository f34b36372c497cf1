-- uses: complete_lanes
SELECT DISTINCT * FROM complete_lanes
