-- uses: feasible_quantities, distinct_supply_changes
WITH versions AS (
    FROM feasible_quantities
    UNION ALL BY NAME
    SELECT *, least(net_available_after_unallocated_so, max_available_to_move) AS feasible_move_qty_row
    FROM distinct_supply_changes
)
SELECT * EXCLUDE (change_id, changed_at, received_at, change_type), change_id AS last_change_id
FROM versions
QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = rank() OVER (
    PARTITION BY sku_number, sku_source, branch_code, lot_number, inventory_location_code
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
