-- uses: network_edges
-- Breadth first from every branch, one leg per step.
WITH RECURSIVE routes(from_branch, to_branch, route) USING KEY (from_branch, to_branch) AS (
    SELECT DISTINCT from_branch, from_branch, [from_branch] FROM network_edges
    UNION ALL
    SELECT routes.from_branch, leg.to_branch, min(list_append(routes.route, leg.to_branch))
    FROM routes JOIN network_edges leg ON leg.from_branch = routes.to_branch
    ANTI JOIN recurring.routes known ON known.from_branch = routes.from_branch AND known.to_branch = leg.to_branch
    GROUP BY ALL
)
SELECT from_branch, to_branch, (len(route) - 1)::INT AS leg_count, route FROM routes WHERE from_branch <> to_branch
