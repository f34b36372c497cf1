-- uses: feasible_quantities
SELECT sku_number, sku_source, branch_code, lot_number, inventory_location_code, unit_cost_pmar_amount,
       median(unit_cost_pmar_amount) OVER item AS median_cost, unit_cost_pmar_amount / median_cost AS cost_ratio,
       count(*) OVER item AS priced_rows
FROM feasible_quantities
WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL AND unit_cost_pmar_amount > 0
  AND isfinite(unit_cost_pmar_amount)
WINDOW item AS (PARTITION BY sku_number, sku_source)
QUALIFY priced_rows >= 5 AND (cost_ratio > 5 OR cost_ratio < 0.2)
