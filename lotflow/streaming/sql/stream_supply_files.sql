-- uses: ingest_supply_files
SELECT * EXCLUDE (status), count(*) OVER lot AS line_count
FROM ingest_supply_files
WHERE status = 'ok' AND sku_number IS NOT NULL AND sku_source IS NOT NULL AND branch_code IS NOT NULL
WINDOW lot AS (PARTITION BY sku_number, sku_source, branch_code, lot_number, inventory_location_code)
QUALIFY row_number() OVER (lot ORDER BY file_id DESC, line_no DESC) = 1
