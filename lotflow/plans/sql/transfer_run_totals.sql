-- uses: prepare_supply, model_rows, analysis_rows, plan_moves
SELECT 'prepared_supply' AS table_name, count(*) AS row_count, count(DISTINCT sku_number) AS sku_count,
       coalesce(sum(feasible_move_qty_row), 0) AS total_qty
FROM prepare_supply
UNION ALL
SELECT 'model', count(*), count(DISTINCT sku_number), coalesce(sum(feasible_move_qty_row), 0) FROM model_rows
UNION ALL
SELECT 'analysis', count(*), count(DISTINCT source_sku_number), coalesce(sum(source_feasible_move_qty_row), 0)
FROM analysis_rows
UNION ALL
SELECT 'moves', count(*), count(DISTINCT sku_number), coalesce(sum(optimized_move_qty), 0) FROM plan_moves
