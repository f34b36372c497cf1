-- The demand rows with NaN as null.
SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR ILIKE '%nan' THEN NULL ELSE COLUMNS(*) END
FROM branch_demand
