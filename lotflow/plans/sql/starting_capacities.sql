-- uses: lot_capacities, source_capacities, destination_capacities
SELECT 'lot' AS ledger, * RENAME (source_branch AS branch_code) FROM lot_capacities
UNION ALL BY NAME
SELECT 'source' AS ledger, * RENAME (source_branch AS branch_code) FROM source_capacities
UNION ALL BY NAME
SELECT 'destination' AS ledger, * RENAME (destination_branch AS branch_code) FROM destination_capacities
