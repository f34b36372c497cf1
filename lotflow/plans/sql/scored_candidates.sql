-- uses: prepare_supply, prepared_demand, active_lanes
WITH lots AS (
    SELECT sku_number, sku_source, COLUMNS(* EXCLUDE (sku_number, sku_source, lot_remark)) AS "source_\0"
    FROM prepare_supply
), needs AS (
    SELECT sku_number, sku_source, COLUMNS(* EXCLUDE (sku_number, sku_source)) AS "destination_\0"
    FROM prepared_demand
)
SELECT *, (from_branch IS NOT NULL)::INT AS active_lane_flag,
       destination_candidate_score + active_lane_flag AS destination_candidate_score_adjusted
FROM lots JOIN needs USING (sku_number, sku_source)
LEFT JOIN active_lanes ON from_branch = source_branch_code AND to_branch = destination_branch_code
WHERE source_branch_code <> destination_branch_code
