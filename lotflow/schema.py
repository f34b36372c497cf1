"""Key columns and table schemas shared across the library.

An *item* is a SKU number under one source system. A *position* is an item at a branch, and a *lot*
is a position's stock under one lot number in one location. A *lane* is a directed, effective-dated route
between two branches. A *candidate* pairs a lot with a receiving branch, and a *move* is a candidate
with an allocated quantity.
"""

from collections.abc import Mapping

ITEM_KEY = ["sku_number", "sku_source"]
POSITION_KEY = [*ITEM_KEY, "branch_code"]
LOT_KEY = [*POSITION_KEY, "lot_number", "inventory_location_code"]
LANE_KEY = ["from_branch", "to_branch"]

SOURCE_KEY = [*ITEM_KEY, "source_branch"]
SOURCE_LOT_KEY = [*SOURCE_KEY, "lot_number", "inventory_location_code"]
DESTINATION_KEY = [*ITEM_KEY, "destination_branch"]
ROUTE_KEY = ["source_branch", "destination_branch"]
MOVE_KEY = [*SOURCE_LOT_KEY, "destination_branch"]
MOVE_QTY = "optimized_move_qty"

# Quantities that differ by no more than this count as equal in audits and comparisons.
QTY_TOLERANCE = 1e-6

# Required columns of the supply extract, with their typical types.
SUPPLY_COLUMNS = {
    "sku_number": "bigint",
    "sku_source": "string",
    "branch_code": "string",
    "source_system_id": "string",
    "company_code": "string",
    "lead_time": "double",
    "stocking_type_label": "string",
    "safety_stock": "double",
    "unit_cost_pmar_amount": "double",
    "on_hand_quantity": "double",
    "available_quantity": "double",
    "lot_status_code": "string",
    "lot_number": "string",
    "inventory_location_code": "string",
    "dnsa_date": "date",
    "days_to_dnsa": "double",
    "compliance_soft_flag": "int",
    "lot_status_soft_flag": "int",
    "eo_reserve_soft_flag": "int",
    "intransit_soft_flag": "int",
    "allocated_type": "string",
    "total_open_so_quantity": "double",
    "net_available_after_unallocated_so": "double",
    "total_net_available_after_unallocated_so": "double",
    "reserve_years_window": "double",
    "usage_in_reserve_window": "double",
    "trailing_6m_company_usage": "double",
    "trailing_12m_company_usage": "double",
    "weeks_with_company_transaction": "double",
    "periods_with_company_transaction": "double",
    "weekly_usage": "double",
    "usage_protection_qty": "double",
    "weeks_of_supply": "double",
    "inv_vs_reserve_usage_window_flag": "int",
    "avail_inv_vs_ss_flag": "int",
    "safety_stock_quality_flag": "int",
    "trusted_safety_stock": "double",
    "weeks_of_supply_soft_flag": "int",
    "source_protected_quantity": "double",
    "candidate_score": "double",
    "max_available_to_move": "double",
}

# Numeric supply columns that arrive as strings because they contain malformed values.
SUPPLY_NUMERIC_STRING_COLUMNS = [
    "unit_cost_pmar_amount",
    "days_to_dnsa",
    "net_available_after_unallocated_so",
]

# Required columns of the demand extract.
DEMAND_COLUMNS = {
    "sku_number": "bigint",
    "sku_source": "string",
    "branch_code": "string",
    "company_code": "string",
    "lead_time": "double",
    "stocking_type_label": "string",
    "safety_stock": "double",
    "spoke_flag": "int",
    "trailing_6m_company_usage": "double",
    "trailing_12m_company_usage": "double",
    "weeks_with_company_transaction": "double",
    "periods_with_company_transaction": "double",
    "reserve_years_window": "double",
    "usage_in_reserve_window": "double",
    "on_hand_quantity": "double",
    "inventory_value_usd_pmar_amount": "double",
    "open_order_quantity": "double",
    "available_quantity": "double",
    "weekly_usage": "double",
    "weeks_of_usage_target": "double",
    "safety_stock_quality_flag": "int",
    "trusted_safety_stock": "double",
    "weeks_of_supply": "double",
    "destination_target_qty": "double",
    "max_available_to_receive": "double",
    "weeks_with_transactions_soft_flag": "int",
    "periods_with_transactions_soft_flag": "int",
    "avail_inv_vs_ss_flag": "int",
    "candidate_score": "double",
}

# Required columns of the lane extract. Its dates arrive as strings.
LANE_COLUMNS = {
    "from_branch": "string",
    "to_branch": "string",
    "effective_from": "string",
    "effective_thru": "string",
}

# The only non-key columns that planning reads. The change feeds contain the same columns.
SUPPLY_VALUE_COLUMNS = [
    *SUPPLY_NUMERIC_STRING_COLUMNS,
    "candidate_score",
    "max_available_to_move",
]
DEMAND_VALUE_COLUMNS = ["candidate_score", "max_available_to_receive"]

# Column types required for planning. A SKU may be numeric or a string, and other columns are passed through.
PLANNING_TYPES = dict.fromkeys(LOT_KEY[1:], "string") | dict.fromkeys(
    [*SUPPLY_VALUE_COLUMNS, *DEMAND_VALUE_COLUMNS], "double"
)

# Model table columns: the candidate attributes needed for allocation.
MODEL_COLUMNS = [
    *SOURCE_LOT_KEY,
    "unit_cost_pmar_amount",
    "destination_branch",
    "days_to_dnsa",
    "source_candidate_score",
    "destination_candidate_score",
    "active_lane_flag",
    "destination_candidate_score_adjusted",
    "feasible_move_qty_row",
    "max_available_to_move",
    "max_available_to_receive",
]
MOVE_COLUMNS = [*MODEL_COLUMNS, MOVE_QTY]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
