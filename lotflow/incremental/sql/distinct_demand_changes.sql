-- Each demand change once, with NaN as null.
SELECT DISTINCT
    CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR ILIKE '%nan' THEN NULL ELSE COLUMNS(*) END
FROM demand_changes
