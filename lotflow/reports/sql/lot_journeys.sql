WITH RECURSIVE trips AS (
    FROM transfer_orders WHERE lot_number IS NOT NULL AND delivered_at >= shipped_at
), linked AS (
    SELECT order_id, source_branch, destination_branch, (
        SELECT order_id FROM trips
        WHERE sku_number = own.sku_number AND sku_source = own.sku_source AND lot_number = own.lot_number
          AND destination_branch = own.source_branch AND delivered_at < own.shipped_at
        ORDER BY delivered_at DESC, order_id DESC LIMIT 1
    ) AS previous_order_id
    FROM trips own
), chains AS (
    SELECT *, order_id AS first_order_id, source_branch AS origin_branch, 1 AS hop_number
    FROM linked WHERE previous_order_id IS NULL
    UNION ALL
    SELECT linked.*, first_order_id, origin_branch, hop_number + 1
    FROM chains JOIN linked ON linked.previous_order_id = chains.order_id
)
SELECT * EXCLUDE (source_branch, destination_branch), destination_branch = origin_branch AS back_at_origin FROM chains
