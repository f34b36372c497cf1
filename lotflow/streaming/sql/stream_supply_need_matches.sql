-- uses: distinct_supply_changes, distinct_demand_changes
SELECT offer.change_id AS supply_change_id, ask.change_id AS demand_change_id, sku_number, sku_source,
       offer.branch_code AS source_branch, ask.branch_code AS destination_branch,
       greatest(offer.changed_at, ask.changed_at) AS matched_at,
       least(net_available_after_unallocated_so, max_available_to_move, max_available_to_receive) AS possible_qty
FROM distinct_supply_changes offer JOIN distinct_demand_changes ask USING (sku_number, sku_source)
WHERE offer.change_type <> 'delete' AND least(net_available_after_unallocated_so, max_available_to_move) > 0
  AND ask.change_type <> 'delete' AND max_available_to_receive > 0 AND offer.branch_code <> ask.branch_code
  AND abs(epoch_us(offer.changed_at) - epoch_us(ask.changed_at)) <= 6 * 3600000000
