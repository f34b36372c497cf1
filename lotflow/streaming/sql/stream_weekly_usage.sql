-- uses: counted_transactions
SELECT sku_number, sku_source, branch_code, date_trunc('week', used_on)::DATE AS week_start, count(*) AS txn_count,
       coalesce(sum(quantity) FILTER (quantity > 0), 0) AS used_qty,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0) AS returned_qty
FROM counted_transactions GROUP BY ALL
