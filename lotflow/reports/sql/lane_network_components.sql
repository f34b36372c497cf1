-- uses: network_edges
WITH RECURSIVE branches AS (
    SELECT DISTINCT code FROM (
        SELECT unnest([from_branch, to_branch]) AS code FROM network_edges
        UNION ALL SELECT branch_code FROM supply_lots
        UNION ALL SELECT branch_code FROM branch_demand
    ) WHERE code <> ''
), both_ways AS (
    FROM network_edges UNION SELECT to_branch, from_branch FROM network_edges
), reaches AS (
    SELECT code, code AS other FROM branches
    UNION SELECT code, to_branch FROM reaches JOIN network_edges ON from_branch = other
), touches AS (
    SELECT code, code AS other FROM branches
    UNION SELECT code, to_branch FROM touches JOIN both_ways ON from_branch = other
), mutual AS (
    SELECT code AS branch_code, min(other) AS mutual_group, count(*) AS mutual_size
    FROM (FROM reaches INTERSECT SELECT other, code FROM reaches) GROUP BY ALL
)
SELECT *
FROM mutual JOIN (SELECT code AS branch_code, min(other) AS island, count(*) AS island_size FROM touches GROUP BY ALL)
     USING (branch_code)
