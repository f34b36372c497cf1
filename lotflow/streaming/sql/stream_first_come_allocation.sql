-- uses: distinct_demand_changes, feasible_quantities, active_lanes
-- Walks each item's requests sender by sender, carrying the list of the grants made so far.
WITH RECURSIVE senders AS (
    SELECT sku_number, sku_source, branch_code AS source_branch, greatest(max(max_available_to_move), 0) AS stock
    FROM feasible_quantities GROUP BY ALL
), offers AS MATERIALIZED (
    SELECT change_id, sku_number, sku_source, source_branch, branch_code AS destination_branch, stock,
           coalesce(max_available_to_receive, 0) AS need,
           EXISTS (FROM active_lanes WHERE from_branch = source_branch AND to_branch = branch_code) AS has_lane
    FROM distinct_demand_changes JOIN senders USING (sku_number, sku_source)
    WHERE change_type <> 'delete' AND source_branch <> branch_code
), turns AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY sku_number, sku_source ORDER BY change_id, has_lane DESC, source_branch
    ) AS turn
    FROM offers
), walk AS (
    SELECT DISTINCT sku_number, sku_source, 0::BIGINT AS done, 0::DOUBLE AS granted_qty, 0::DOUBLE AS source_left,
           []::STRUCT(sender VARCHAR, receiver VARCHAR, qty DOUBLE)[] AS grants
    FROM turns
    UNION ALL
    SELECT sku_number, sku_source, turn, amount, available - amount,
           if(amount > 0, list_append(grants, {sender: source_branch, receiver: destination_branch, qty: amount}),
              grants)
    FROM (
        SELECT *, greatest(least(available, asked), 0) AS amount
        FROM (
            SELECT *,
                stock - coalesce(list_sum([it.qty FOR it IN grants IF it.sender = source_branch]), 0) AS available,
                need - coalesce(list_sum([it.qty FOR it IN grants IF it.receiver = destination_branch]), 0) AS asked
            FROM (SELECT *, done + 1 AS turn FROM walk) JOIN turns USING (sku_number, sku_source, turn)
        )
    )
)
SELECT change_id, sku_number, sku_source, source_branch, destination_branch, granted_qty, source_left
FROM (SELECT *, done AS turn FROM walk) JOIN turns USING (sku_number, sku_source, turn)
WHERE granted_qty > 0
