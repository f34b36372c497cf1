-- uses: guarded_candidates, prepare_supply, plan_moves_guarded, destination_fill
WITH lots AS (
    SELECT sku_number, sku_source, branch_code AS source_branch, lot_number, inventory_location_code,
           min(net_available_after_unallocated_so) AS unsold
    FROM prepare_supply GROUP BY ALL
), stock AS (
    SELECT sku_number, sku_source, source_branch, source_capacity AS send_limit,
           sum(greatest(lot_capacity, unsold)) AS held
    FROM (SELECT DISTINCT sku_number, sku_source, source_branch, lot_number, inventory_location_code,
                 source_capacity, lot_capacity
          FROM guarded_candidates)
    NATURAL JOIN lots
    GROUP BY ALL
), shipped AS (
    SELECT sku_number, sku_source, source_branch, sum(optimized_move_qty) AS sent FROM plan_moves_guarded GROUP BY ALL
), senders AS (
    SELECT sku_number, sku_source, source_branch, send_limit, held - sent AS spare_stock_qty,
           sum(shortfall_qty) AS open_need_qty
    FROM stock JOIN shipped USING (sku_number, sku_source, source_branch)
    JOIN destination_fill USING (sku_number, sku_source)
    WHERE branch_code <> source_branch AND send_limit - sent <= 0.000001
    GROUP BY ALL
)
SELECT *, least(spare_stock_qty, open_need_qty) AS held_back_qty FROM senders WHERE held_back_qty > 0.000001
