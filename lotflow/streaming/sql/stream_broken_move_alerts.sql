-- uses: distinct_supply_changes, plan_moves_guarded
WITH planned AS (
    SELECT sku_number, sku_source, source_branch AS branch_code, lot_number, inventory_location_code,
           sum(optimized_move_qty) AS planned_qty
    FROM plan_moves_guarded GROUP BY ALL
), readings AS (
    SELECT change_id, changed_at, planned.*,
           if(change_type = 'delete', 0, net_available_after_unallocated_so) AS available_qty,
           if(available_qty < planned_qty, 'short', 'recovered') AS alert_kind
    FROM distinct_supply_changes
    JOIN planned USING (sku_number, sku_source, branch_code, lot_number, inventory_location_code)
    WHERE available_qty IS NOT NULL
)
SELECT * FROM readings
QUALIFY alert_kind <> lag(alert_kind, 1, 'recovered') OVER (
    PARTITION BY sku_number, sku_source, branch_code, lot_number, inventory_location_code ORDER BY changed_at, change_id
)
