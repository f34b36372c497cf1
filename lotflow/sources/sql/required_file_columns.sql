SELECT unnest([
    'sku_number', 'sku_source', 'branch_code', 'lot_number', 'inventory_location_code', 'unit_cost_pmar_amount',
    'dnsa_date', 'days_to_dnsa', 'net_available_after_unallocated_so', 'candidate_score', 'max_available_to_move'
]) AS column_name
