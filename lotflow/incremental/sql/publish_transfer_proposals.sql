-- uses: plan_moves_guarded
WITH proposals AS (
    SELECT sku_number, sku_source, source_branch, lot_number, destination_branch, sum(optimized_move_qty) AS ordered_qty
    FROM plan_moves_guarded GROUP BY ALL
), pending AS (
    SELECT sku_number, sku_source, source_branch, lot_number, destination_branch, max(order_id) AS order_id
    FROM transfer_orders WHERE decision IS NULL GROUP BY ALL
), published AS (
    SELECT coalesce(order_id, (SELECT coalesce(max(order_id), 0) FROM transfer_orders) + row_number() OVER (
               PARTITION BY order_id IS NULL ORDER BY sku_number, sku_source, source_branch, lot_number,
               destination_branch
           )) AS order_id,
           DATE '2025-06-30' AS run_date, proposals.*, NULL::VARCHAR AS decision, 'proposed' AS order_state
    FROM proposals LEFT JOIN pending USING (sku_number, sku_source, source_branch, lot_number, destination_branch)
)
SELECT * FROM published
UNION ALL
SELECT order_id, run_date, sku_number, sku_source, source_branch, lot_number, destination_branch, ordered_qty, decision,
       if(decision IS NULL, 'withdrawn', 'decided')
FROM transfer_orders ANTI JOIN published USING (order_id)
