-- uses: counted_transactions
SELECT sku_number, sku_source, branch_code, sum(quantity) AS usage_12m,
       coalesce(sum(quantity) FILTER (used_on >= DATE '2024-12-30'), 0) AS usage_6m, sum(quantity) / 52 AS weekly_usage,
       count(DISTINCT date_trunc('week', used_on)) FILTER (quantity > 0) AS active_weeks,
       count(DISTINCT date_trunc('month', used_on)) FILTER (quantity > 0) AS active_months,
       max(used_on) FILTER (quantity > 0) AS last_used_on
FROM counted_transactions WHERE used_on >= DATE '2024-07-01' AND used_on < DATE '2025-06-30'
GROUP BY ALL
