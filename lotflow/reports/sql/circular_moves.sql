-- uses: item_flows
WITH RECURSIVE reaches AS (
    SELECT sku_number, sku_source, source_branch AS origin, destination_branch AS source_branch FROM item_flows
    UNION
    SELECT sku_number, sku_source, origin, destination_branch
    FROM reaches JOIN item_flows USING (sku_number, sku_source, source_branch)
), mutual AS (
    SELECT sku_number, sku_source, source_branch, origin AS destination_branch,
           min(origin) OVER around AS loop_branch, count(*) OVER around AS loop_size
    FROM (FROM reaches INTERSECT SELECT sku_number, sku_source, source_branch, origin FROM reaches)
    WINDOW around AS (PARTITION BY sku_number, sku_source, source_branch)
)
SELECT * FROM item_flows JOIN mutual USING (sku_number, sku_source, source_branch, destination_branch)
