-- uses: plan_moves_guarded
WITH ends AS (
    SELECT source_branch AS branch_code, destination_branch AS partner, true AS leaves, optimized_move_qty AS qty,
           coalesce(unit_cost_pmar_amount, 0) AS cost
    FROM plan_moves_guarded
    UNION ALL
    SELECT destination_branch, source_branch, false, optimized_move_qty, coalesce(unit_cost_pmar_amount, 0)
    FROM plan_moves_guarded
)
SELECT branch_code,
       count(*) FILTER (leaves) AS moves_out, sum(if(leaves, qty, 0)) AS qty_out,
       sum(if(leaves, qty * cost, 0)) AS value_out,
       count(*) FILTER (NOT leaves) AS moves_in, sum(if(leaves, 0, qty)) AS qty_in,
       sum(if(leaves, 0, qty * cost)) AS value_in,
       qty_in - qty_out AS net_qty, count(DISTINCT partner) AS partner_count
FROM ends GROUP BY branch_code
