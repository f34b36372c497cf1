"""Reports on a plan's impact on branches: workload, demand fulfillment, stock cover and remaining stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import agg_each, named_columns
from lotflow.operators.candidates import (
    build_planning_model,
    prepare_lots,
    prepare_needs,
)
from lotflow.operators.groups import Groups
from lotflow.operators.moves import GUARDED_RULES, allocate_candidates
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import (
    DESTINATION_KEY,
    ITEM_KEY,
    LOT_KEY,
    MOVE_QTY,
    POSITION_KEY,
    SOURCE_LOT_KEY,
)
from lotflow.sources.extracts import load_extracts
from lotflow.sources.tables import EXTRACT_DATE

LOT_WARNINGS = [
    "compliance_soft_flag",
    "lot_status_soft_flag",
    "eo_reserve_soft_flag",
    "intransit_soft_flag",
]


def _explode_move_endpoints(moves: DataFrame) -> DataFrame:
    """Explode each move into an outbound and an inbound row so that both can be aggregated in one pass."""
    outbound_fields = f"source_branch, destination_branch, {MOVE_QTY}, 0D"
    inbound_fields = f"destination_branch, source_branch, 0D, {MOVE_QTY}"
    return moves.selectExpr(
        "*",
        f"stack(2, {outbound_fields}, {inbound_fields}) AS (branch_code, partner, qty_out, qty_in)",
    )


def compute_net_flow(moves: DataFrame) -> DataFrame:
    """Aggregate outbound and inbound move count, quantity and value per branch. A missing cost counts as 0."""
    agg_exprs = {}
    for direction in ("out", "in"):
        agg_exprs[f"moves_{direction}"] = f"count_if(qty_{direction} > 0)"
        agg_exprs[f"qty_{direction}"] = f"sum(qty_{direction})"
        agg_exprs[f"value_{direction}"] = (
            f"coalesce(sum(qty_{direction} * unit_cost_pmar_amount) FILTER (WHERE qty_{direction} > 0), 0)"
        )
    agg_exprs |= {
        "net_qty": "sum(qty_in) - sum(qty_out)",
        "partner_count": "count(DISTINCT partner)",
    }
    return (
        _explode_move_endpoints(moves)
        .groupBy("branch_code")
        .agg(*named_columns(**agg_exprs))
    )


def find_bidirectional_positions(moves: DataFrame) -> DataFrame:
    """Find positions that both send and receive, with their avoidable and directly swapped quantities."""
    endpoints = _explode_move_endpoints(moves)
    partner_totals = endpoints.groupBy(*POSITION_KEY, "partner").agg(
        *named_columns(sent="sum(qty_out)", received="sum(qty_in)")
    )
    positions = partner_totals.groupBy(*POSITION_KEY).agg(
        *named_columns(
            sent_qty="sum(sent)",
            received_qty="sum(received)",
            avoidable_qty="least(sum(sent), sum(received))",
            swapped_qty="sum(least(sent, received))",
        )
    )
    return positions.filter("avoidable_qty > 0")


def compute_warning_exposure(moves: DataFrame, supply: DataFrame) -> DataFrame:
    """Aggregate moves from flagged lots by source branch and warning. A lot is flagged if any of its rows is."""
    flagged_supply = supply.filter(" OR ".join(f"{flag} = 1" for flag in LOT_WARNINGS))
    lots = flagged_supply.withColumnRenamed("branch_code", "source_branch").groupBy(
        *SOURCE_LOT_KEY
    )
    moves_with_flags = moves.join(
        lots.agg(*named_columns(**{flag: f"any({flag} = 1)" for flag in LOT_WARNINGS})),
        SOURCE_LOT_KEY,
        "left",
    )
    flagged_qty = f"sum(IF(carried, {MOVE_QTY}, 0D))"
    return (
        moves_with_flags.unpivot(
            ["source_branch", MOVE_QTY], LOT_WARNINGS, "flag_name", "carried"
        )
        .groupBy("source_branch", "flag_name")
        .agg(
            *named_columns(
                flagged_moves="count_if(carried)",
                flagged_qty=flagged_qty,
                flagged_share=f"{flagged_qty} / sum({MOVE_QTY})",
            )
        )
    )


def compute_demand_coverage(model: Groups, demand: DataFrame) -> DataFrame:
    """Compute the guarded plan's allocated quantity and shortfall for each position with positive demand."""
    allocated = allocate_candidates(
        model,
        GUARDED_RULES,
        [
            *DESTINATION_KEY,
            "source_branch",
            "destination_capacity",
            "destination_spare",
            MOVE_QTY,
        ],
    )
    destination_totals = allocated.groupBy(
        *ITEM_KEY, *named_columns(branch_code="destination_branch")
    ).agg(
        *named_columns(
            capacity="max(destination_capacity)",
            spare="max(destination_spare)",
            received=f"sum({MOVE_QTY})",
            senders=f"count(DISTINCT IF({MOVE_QTY} > 0, source_branch, NULL))",
        )
    )
    grouped_demand = (
        prepare_needs(demand).dropna(subset=POSITION_KEY).groupBy(*POSITION_KEY)
    )
    coverage = grouped_demand.agg(
        *named_columns(listed_need="max(max_available_to_receive)")
    ).join(destination_totals, POSITION_KEY, "left")
    return coverage.selectExpr(
        *POSITION_KEY,
        "coalesce(capacity, listed_need) AS need_qty",
        "coalesce(received, 0) AS received_qty",
        "coalesce(spare, listed_need) AS shortfall_qty",
        "least(coalesce(try_divide(received, capacity), 0), 1) AS fill_rate",
        "coalesce(senders, 0) AS sender_count",
        """CASE WHEN capacity IS NULL THEN 'no_candidate' WHEN received = 0 THEN 'unserved'
                WHEN spare = 0 THEN 'filled' ELSE 'partial' END AS status""",
    ).filter("need_qty > 0")


def summarize_remaining_stock_by_age(moves: DataFrame, supply: DataFrame) -> DataFrame:
    """Aggregate movable and remaining stock by branch and days-to-expiry bucket."""
    lots = (
        prepare_lots(supply)
        .dropna(subset=POSITION_KEY)
        .groupBy(*LOT_KEY)
        .agg(
            *named_columns(
                stock="greatest(max(feasible_move_qty_row), 0D)",
                cost="coalesce(max(unit_cost_pmar_amount), 0D)",
                days="min(days_to_dnsa)",
            )
        )
    )
    moved_by_lot = (
        moves.withColumnRenamed("source_branch", "branch_code")
        .groupBy(*LOT_KEY)
        .agg(*named_columns(moved=f"sum({MOVE_QTY})"))
    )
    age_band = """CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'past' WHEN days < 90 THEN 'under_90'
                       WHEN days < 365 THEN 'under_365' ELSE 'later' END"""
    return (
        lots.join(moved_by_lot, LOT_KEY, "left")
        .fillna({"moved": 0})
        .groupBy("branch_code", *named_columns(age_band=age_band))
        .agg(
            *named_columns(
                lot_count="count(*)",
                stock_qty="sum(stock)",
                moved_qty="sum(moved)",
                leftover_qty="sum(greatest(stock - moved, 0D))",
                leftover_value="sum(greatest(stock - moved, 0D) * cost)",
            )
        )
    )


def project_stock_cover(moves: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute each destination's stock and weeks of supply before and after the plan, against its target."""
    flows = (
        _explode_move_endpoints(moves)
        .groupBy(*POSITION_KEY)
        .agg(*named_columns(qty_in="sum(qty_in)", qty_out="sum(qty_out)"))
    )
    agg_exprs = agg_each(
        "max", "available_quantity", "weekly_usage", "weeks_of_usage_target"
    )
    stock = prepare_needs(demand).groupBy(*POSITION_KEY).agg(*agg_exprs)
    return (
        flows.filter("qty_in > 0")
        .join(stock, POSITION_KEY, "left")
        .selectExpr(
            *POSITION_KEY,
            "coalesce(available_quantity, 0) AS available_before",
            "qty_in",
            "qty_out",
            "available_before + qty_in - qty_out AS available_after",
            "IF(weekly_usage > 0, available_before / weekly_usage, NULL) AS weeks_before",
            "IF(weekly_usage > 0, available_after / weekly_usage, NULL) AS weeks_after",
            "weeks_after >= weeks_of_usage_target - 1e-6 AS reaches_target",
        )
    )


def branch_net_flow(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report each branch's outbound and inbound workload and stock value under the guarded plan."""
    return compute_net_flow(
        compute_guarded_moves(
            load_extracts(spark, data_dir), run_date, "unit_cost_pmar_amount"
        )
    )


def cross_shipments(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Find branches that both send and receive the same item, and the resulting avoidable freight volume."""
    return find_bidirectional_positions(
        compute_guarded_moves(load_extracts(spark, data_dir), run_date)
    )


def soft_flag_exposure(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report each source branch's planned volume with a compliance, status, reserve or in-transit warning."""
    extracts = load_extracts(spark, data_dir)
    return compute_warning_exposure(
        compute_guarded_moves(extracts, run_date), extracts.supply
    )


def destination_fill(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report each destination's fill rate and the shortfall that purchasing must cover."""
    extracts = load_extracts(spark, data_dir).for_planning()
    return compute_demand_coverage(
        build_planning_model(extracts, run_date), extracts.demand
    )


def leftover_stock_aging(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report the movable stock remaining after the plan, by branch and days to expiry."""
    extracts = load_extracts(spark, data_dir).for_planning()
    return summarize_remaining_stock_by_age(
        compute_guarded_moves(extracts, run_date), extracts.supply
    )


def cover_after_plan(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Project each destination's stock and weeks of supply after the plan is executed."""
    extracts = load_extracts(spark, data_dir)
    return project_stock_cover(
        compute_guarded_moves(extracts, run_date), extracts.demand
    )
