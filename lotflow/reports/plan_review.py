"""Plan review reports: alternative candidates, fallback lots, capacity audit and reconciliation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.kernels.ledgers import RANK, is_move_or_negative
from lotflow.operators.candidates import build_planning_model
from lotflow.operators.groups import Groups
from lotflow.operators.joins import join_summary
from lotflow.operators.lanes import count_active_periods, rename_to_route_keys
from lotflow.operators.moves import (
    GUARDED_RULES,
    LEDGER_KEY,
    STANDARD_RULES,
    allocate_candidates,
    explode_by_ledger,
    choose_moves,
)
from lotflow.operators.scans import min_before, scan
from lotflow.plans.standard import load_model
from lotflow.schema import (
    DESTINATION_KEY,
    ITEM_KEY,
    LOT_KEY,
    MOVE_KEY,
    MOVE_QTY,
    POSITION_KEY,
    QTY_TOLERANCE,
    ROUTE_KEY,
    SOURCE_KEY,
    SOURCE_LOT_KEY,
)
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE


def get_moves_with_alternatives(model: Groups) -> DataFrame:
    """Return the distinct candidates of each item and sender that ships, with their guarded move quantity or null."""
    display_columns = [
        "days_to_dnsa",
        "source_candidate_score",
        "destination_candidate_score_adjusted",
        "active_lane_flag",
    ]
    allocated = allocate_candidates(
        model, GUARDED_RULES, [*MOVE_KEY, RANK, *display_columns, MOVE_QTY]
    )
    agg_exprs = {
        RANK: f"min({RANK})",
        **{name: f"min_by({name}, {RANK})" for name in display_columns},
        MOVE_QTY: f"nullif(sum({MOVE_QTY}), 0)",
    }
    distinct_candidates = materialize(
        allocated.groupBy(*MOVE_KEY).agg(*named_columns(**agg_exprs))
    )
    senders = (
        distinct_candidates.filter(f"{MOVE_QTY} > 0")
        .groupBy(*SOURCE_KEY)
        .agg(*named_columns(move_count="count(*)"))
    )
    return join_summary(distinct_candidates, senders, SOURCE_KEY)


def find_overdrawn_ledgers(model: Groups) -> DataFrame:
    """Return ledgers whose capacity the standard plan exceeds, with the item's count of negative-capacity ledgers."""
    capacity_columns = [f"{ledger.name}_capacity" for ledger in STANDARD_RULES.ledgers]
    audit_filter = partial(is_move_or_negative, capacity_columns)
    audit_rows = allocate_candidates(
        model, STANDARD_RULES, [*MOVE_KEY, *capacity_columns, MOVE_QTY], audit_filter
    )
    ledgers = (
        explode_by_ledger(
            audit_rows, [MOVE_QTY], capacity=lambda ledger: f"{ledger.name}_capacity"
        )
        .groupBy(*LEDGER_KEY, "capacity")
        .agg(
            *named_columns(
                moved_qty=f"sum(greatest({MOVE_QTY}, 0D))",
                excess_qty="moved_qty - greatest(capacity, 0D)",
            )
        )
    )
    is_overdrawn = f"excess_qty > {QTY_TOLERANCE}"
    anomalies = materialize(ledgers.filter(f"{is_overdrawn} OR capacity < 0"))
    negative_counts = anomalies.groupBy(*ITEM_KEY).agg(
        *named_columns(negative_ledgers="count_if(capacity < 0)")
    )
    return join_summary(
        anomalies.filter(is_overdrawn), negative_counts, ITEM_KEY
    ).selectExpr(*anomalies.columns, "negative_ledgers")


def reconcile_review_sheet(extracts: Extracts, run_date: date) -> DataFrame:
    """Return row count and quantity mismatches between the review sheet and the standard plan, per SKU and sender.

    Join fan-out repeats a move on the sheet once per matching supply row, demand row and lane period,
    under every source of its SKU. Multiplying those counts avoids building the sheet itself.
    """
    join_keys = [name for name in MOVE_KEY if name != "sku_source"]
    moves = choose_moves(
        build_planning_model(extracts, run_date), STANDARD_RULES, [*join_keys, MOVE_QTY]
    )
    planned = materialize(
        moves.groupBy(*join_keys).agg(
            *named_columns(moves="count(*)", qty=f"sum({MOVE_QTY})")
        )
    )
    supply_counts = (
        extracts.supply.groupBy(*LOT_KEY).count().toDF(*SOURCE_LOT_KEY, "supply_rows")
    )
    demand_counts = (
        extracts.demand.groupBy(*POSITION_KEY)
        .count()
        .toDF(*DESTINATION_KEY, "demand_rows")
    )
    matches = (
        planned.join(
            supply_counts, [name for name in SOURCE_LOT_KEY if name in join_keys]
        )
        .join(demand_counts, DESTINATION_KEY)
        .join(
            materialize(
                rename_to_route_keys(count_active_periods(extracts.lanes, run_date))
            ),
            ROUTE_KEY,
            "left",
        )
    )
    sender_key = ["sku_number", "source_branch"]
    fanout_expr = "supply_rows * demand_rows * coalesce(periods, 1)"
    comparison_dfs = [
        planned.select(
            *sender_key, *named_columns(planned_moves="moves", planned_qty="qty")
        ),
        matches.select(
            *sender_key,
            *named_columns(
                reported_moves=f"{fanout_expr} * moves",
                reported_qty=f"{fanout_expr} * qty",
            ),
        ),
    ]
    agg_exprs = agg_each(
        "sum", "planned_moves", "planned_qty", "reported_moves", "reported_qty"
    )
    totals = union_all(comparison_dfs).groupBy(*sender_key).agg(*agg_exprs).fillna(0)
    is_mismatch = (
        f"planned_moves <> reported_moves OR abs(difference_qty) > {QTY_TOLERANCE}"
    )
    return with_columns(totals, difference_qty="reported_qty - planned_qty").filter(
        is_mismatch
    )


def find_fallback_lots(model: Groups) -> DataFrame:
    """For each guarded move, find the best-ranked lot at another sender with enough spare stock to cover it.

    To avoid joining moves to lots, each receiver's offers (lots with spare stock) and moves are sorted
    together by descending quantity, so every offer preceding a move can cover it. Only two running
    minimums are then needed: the best-ranked offer, and the best from a sender other than that offer's.
    """
    allocated = allocate_candidates(
        model, GUARDED_RULES, [*MOVE_KEY, RANK, "lot_spare", "source_spare", MOVE_QTY]
    )
    stack_expr = f"stack(2, false, least(lot_spare, source_spare), true, {MOVE_QTY}) AS (is_move, units)"
    offers_and_moves = materialize(
        allocated.selectExpr(*MOVE_KEY, RANK, stack_expr).filter("units > 0")
    )
    offer_expr = f"IF(is_move, NULL, struct({RANK}, source_branch, lot_number, inventory_location_code, units))"
    sort_order = ["units desc", "is_move", RANK]
    with_best = scan(
        Groups.of(with_columns(offers_and_moves, offer=offer_expr), DESTINATION_KEY),
        sort_order,
        best=min_before("offer"),
    )
    # If an offer and the running best have different senders, the worse-ranked one is a runner-up candidate.
    runner_up_expr = (
        "IF(offer.source_branch <> best.source_branch, greatest(offer, best), NULL)"
    )
    moves = (
        scan(with_best, sort_order, runner_up=min_before(runner_up_expr))
        .rows()
        .filter("is_move")
    )
    return with_columns(
        moves, fallback="IF(best.source_branch <> source_branch, best, runner_up)"
    ).selectExpr(
        *MOVE_KEY,
        f"units AS {MOVE_QTY}",
        "fallback.source_branch AS fallback_branch",
        "fallback.lot_number AS fallback_lot_number",
        "fallback.inventory_location_code AS fallback_location_code",
        "fallback.units AS fallback_spare_qty",
    )


def move_report_by_item(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report moves with their alternatives, without mixing SKU sources or double-counting moves."""
    return get_moves_with_alternatives(load_model(spark, data_dir, run_date))


def plan_capacity_audit(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Find lots, senders and receivers that the standard plan over-allocates because of negative capacities."""
    return find_overdrawn_ledgers(
        build_planning_model(load_extracts(spark, data_dir), run_date)
    )


def report_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report discrepancies between the review sheet and the planned moves."""
    return reconcile_review_sheet(load_extracts(spark, data_dir), run_date)


def runner_up_lots(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Find a fallback lot at another branch for each move, in case the planned sender can't ship."""
    return find_fallback_lots(
        build_planning_model(load_extracts(spark, data_dir), run_date)
    )
