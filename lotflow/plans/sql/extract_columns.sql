SELECT 'supply_lots' AS table_name, name AS column_name, value AS filled_rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM supply_lots) ON COLUMNS(*))
UNION ALL
SELECT 'branch_demand', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM branch_demand) ON COLUMNS(*))
UNION ALL
SELECT 'supply_lanes', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM supply_lanes) ON COLUMNS(*))
