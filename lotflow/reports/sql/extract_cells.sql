-- Every value of the supply and demand extracts as text, with its row, its key and its column's type.
WITH numbered AS (
    SELECT 'supply_lots' AS table_name, row_number() OVER () AS row_id, supply_lots::VARCHAR AS whole_row,
           struct_pack(sku_number, sku_source, branch_code, lot_number, inventory_location_code) AS row_key,
           {text: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} AS "\0"
    FROM supply_lots
    UNION ALL BY NAME
    SELECT 'branch_demand' AS table_name, row_number() OVER () AS row_id, branch_demand::VARCHAR AS whole_row,
           struct_pack(sku_number, sku_source, branch_code, lot_number := NULL,
                       inventory_location_code := NULL) AS row_key,
           {text: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))} AS "\0"
    FROM branch_demand
)
SELECT table_name, row_id, row_key, version, name AS column_name, value.text, value.type
FROM (
    UNPIVOT (SELECT * EXCLUDE (whole_row), dense_rank() OVER (ORDER BY whole_row) AS version FROM numbered)
    ON COLUMNS(* EXCLUDE (table_name, row_id, row_key, version))
)
