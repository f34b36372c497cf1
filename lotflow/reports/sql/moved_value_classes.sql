-- uses: plan_moves_guarded
WITH items AS (
    SELECT sku_number, sku_source, round(sum(optimized_move_qty * unit_cost_pmar_amount), 6) AS moved_value
    FROM plan_moves_guarded WHERE unit_cost_pmar_amount > 0 AND isfinite(unit_cost_pmar_amount) GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS value_rank,
       coalesce(sum(moved_value) OVER (ranked ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                / nullif(sum(moved_value) OVER (), 0), 0) AS share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS value_class
FROM items
WINDOW ranked AS (ORDER BY moved_value DESC, sku_number, sku_source)
