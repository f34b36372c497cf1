-- uses: counted_transactions
SELECT order_id, count(txn_id) AS txn_count, coalesce(sum(quantity), 0) AS used_qty, min(used_at) AS first_used_at,
       greatest(max(if(NOT isnan(delivered_qty), delivered_qty, ordered_qty)) - used_qty, 0) AS unused_qty
FROM transfer_orders orders
LEFT JOIN counted_transactions used ON used.sku_number = orders.sku_number AND used.sku_source = orders.sku_source
      AND branch_code = destination_branch AND quantity > 0 AND used_at >= delivered_at
      AND epoch_us(used_at) < epoch_us(delivered_at) + 91 * 86400000000
WHERE delivered_at IS NOT NULL
GROUP BY order_id
