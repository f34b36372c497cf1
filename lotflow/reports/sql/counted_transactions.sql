SELECT DISTINCT txn_id, sku_number, sku_source, branch_code, used_at, quantity,
       make_timestamp(epoch_us(used_at))::DATE AS used_on
FROM usage_transactions
WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL AND branch_code IS NOT NULL AND NOT isnan(quantity)
