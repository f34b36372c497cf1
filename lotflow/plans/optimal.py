"""Optimal plans, used as a benchmark for the greedy plan and as an alternative to it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.kernels.ledgers import RANK
from lotflow.operators.candidates import build_planning_model
from lotflow.operators.fan_out import fan_out_join
from lotflow.operators.flows import solve_optimal_flows
from lotflow.operators.groups import Groups
from lotflow.operators.joins import join_summary
from lotflow.operators.moves import GUARDED_RULES, allocate_candidates, choose_moves
from lotflow.operators.scans import scan, sum_before
from lotflow.plans.variants import ACTIVE_LANES_ONLY_RULES
from lotflow.schema import (
    DESTINATION_KEY,
    ITEM_KEY,
    MOVE_KEY,
    MOVE_QTY,
    POSITION_KEY,
    SOURCE_KEY,
    SOURCE_LOT_KEY,
)
from lotflow.session import run_concurrently
from lotflow.sources.extracts import load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE

_ITEM_ROUTE = [*SOURCE_KEY, "destination_branch"]


def split_lots_and_routes(
    model: Groups, told_apart: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Aggregate candidates into a lots table and a routes table in one pass.

    Each has its guarded capacities, its component of the unit `score`, and its `greedy_qty`. Routes that
    fail the SQL predicate `told_apart` are rolled up into one row per destination, with a null source.
    """
    score_columns = [
        "source_candidate_score",
        "destination_candidate_score_adjusted",
        "active_lane_flag",
    ]
    capacity_columns = ["lot_capacity", "source_capacity", "destination_capacity"]
    allocated = allocate_candidates(
        model,
        GUARDED_RULES,
        [*MOVE_KEY, *score_columns, *capacity_columns, RANK, MOVE_QTY],
    )
    allocated = with_columns(allocated, sender=f"IF({told_apart}, source_branch, NULL)")
    aggregated = materialize(
        allocated.groupingSets(
            [SOURCE_LOT_KEY, [*DESTINATION_KEY, "sender"]], *MOVE_KEY, "sender"
        ).agg(
            *named_columns(
                lot_score=f"min_by(source_candidate_score, {RANK})",
                route_score="max(destination_candidate_score_adjusted)",
                greedy_qty=f"sum({MOVE_QTY})",
            ),
            *agg_each("max", "active_lane_flag", *capacity_columns),
        )
    )
    lots = aggregated.filter("destination_branch IS NULL").selectExpr(
        *SOURCE_LOT_KEY,
        "lot_score AS score",
        "lot_capacity AS units",
        "source_capacity",
        "greedy_qty",
    )
    routes = with_columns(
        aggregated.filter("destination_branch IS NOT NULL"), source_branch="sender"
    ).selectExpr(
        *_ITEM_ROUTE,
        "route_score AS score",
        "active_lane_flag",
        "destination_capacity",
        "greedy_qty",
    )
    return lots, routes


def compute_optimality_gap(model: Groups) -> DataFrame:
    """Compare each item's greedy total with its maximum flow, with and without requiring an active lane."""
    lots, routes = split_lots_and_routes(model, told_apart="active_lane_flag = 1")
    stock = materialize(_aggregate_score_tiers(with_columns(lots, score="1D")))
    active_lanes = with_columns(routes.filter("active_lane_flag = 1"), score="0D")
    quantities = union_all(
        [
            routes.selectExpr(*ITEM_KEY, "greedy_qty"),
            _compute_max_flow_without_lanes(stock, routes),
            choose_moves(
                model, ACTIVE_LANES_ONLY_RULES, [*ITEM_KEY, MOVE_QTY]
            ).withColumnRenamed(MOVE_QTY, "greedy_lane_qty"),
            solve_optimal_flows(
                stock, active_lanes, ITEM_KEY, all_alike=True
            ).selectExpr(*ITEM_KEY, "flow_qty AS best_lane_qty"),
        ]
    )
    sum_exprs = agg_each(
        "sum", "greedy_qty", "best_qty", "greedy_lane_qty", "best_lane_qty"
    )
    return quantities.groupBy(*ITEM_KEY).agg(*sum_exprs).fillna(0)


def _compute_max_flow_without_lanes(stock: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute each item's maximum flow, `best_qty`, when a branch can ship to any other branch.

    The minimum cut then consists of all sources, all destinations, or both sets excluding a single branch.
    """
    supply = stock.selectExpr(
        *ITEM_KEY,
        "source_branch AS branch_code",
        "least(units, source_capacity) AS offered",
    )
    demand = routes.selectExpr(
        *ITEM_KEY, "destination_branch AS branch_code", "destination_capacity AS wanted"
    )
    branches = (
        union_all([supply, demand])
        .groupBy(*POSITION_KEY)
        .agg(*agg_each("max", "offered", "wanted"))
        .fillna(0)
    )
    window_spec = f"PARTITION BY {', '.join(ITEM_KEY)} ORDER BY offered + wanted DESC"
    branches = with_columns(
        branches, is_largest=f"row_number() OVER ({window_spec}) = 1"
    )
    cut_capacities_sql = (
        "sum(offered), sum(wanted), sum(IF(is_largest, 0D, offered + wanted))"
    )
    return branches.groupBy(*ITEM_KEY).agg(
        *named_columns(best_qty=f"least({cut_capacities_sql})")
    )


def solve_best_score_plan(model: Groups) -> DataFrame:
    """Return every distinct candidate with its quantity in a plan that maximizes the total score.

    Flows between branches are solved first. Each source's lots (by descending score) and flows are then
    mapped to cumulative quantity intervals, and a candidate gets the overlap of its lot and flow intervals.
    """
    lots, routes = split_lots_and_routes(model)
    window_spec = f"PARTITION BY {', '.join(SOURCE_KEY)} ORDER BY destination_branch ROWS UNBOUNDED PRECEDING"
    flows = with_columns(
        solve_optimal_flows(_aggregate_score_tiers(lots), routes, ITEM_KEY),
        flow_end=f"sum(flow_qty) OVER ({window_spec})",
    )
    lot_order = ["score desc", "lot_number", "inventory_location_code"]
    routes, lots = run_concurrently(
        lots.sparkSession,
        lambda: materialize(
            routes.join(flows, _ITEM_ROUTE, "left").fillna(0, ["flow_qty", "flow_end"])
        ),
        lambda: materialize(
            scan(
                Groups.of(lots, SOURCE_KEY), lot_order, ahead=sum_before("units")
            ).rows()
        ),
    )

    source_totals = routes.groupBy(*SOURCE_KEY).agg(
        *named_columns(shipped="max(flow_end)")
    )
    allocated_lots = with_columns(
        join_summary(lots, source_totals, SOURCE_KEY),
        flow_qty="greatest(least(units, shipped - ahead), 0D)",
    )
    score_components = union_all(
        df.selectExpr(*ITEM_KEY, "score", "flow_qty", "greedy_qty")
        for df in (allocated_lots, routes)
    )
    item_scores = score_components.groupBy(*ITEM_KEY).agg(
        *named_columns(
            item_best_score="sum(score * flow_qty)",
            item_greedy_score="sum(score * greedy_qty)",
        )
    )

    route_flows = routes.selectExpr(
        *_ITEM_ROUTE, "score AS route_score", "flow_qty", "flow_end"
    ).join(item_scores, ITEM_KEY)
    overlap_expr = (
        "least(ahead + units, flow_end) - greatest(ahead, flow_end - flow_qty)"
    )
    return (
        fan_out_join(lots, materialize(route_flows), SOURCE_KEY)
        .rows()
        .selectExpr(
            *MOVE_KEY,
            "score + route_score AS unit_score",
            f"IF(score + route_score > 0, greatest({overlap_expr}, 0D), 0D) AS move_qty",
            # When the greedy plan is already optimal, the two sums differ only by floating-point error.
            "greatest(item_best_score, item_greedy_score) AS item_best_score",
            "item_greedy_score",
        )
    )


def _aggregate_score_tiers(lots: DataFrame) -> DataFrame:
    score_tiers = lots.filter("units > 0").groupBy(*SOURCE_KEY, "score")
    return score_tiers.agg(
        *named_columns(units="sum(units)", source_capacity="max(source_capacity)")
    )


def greedy_optimality_gap(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Measure how many more units of each item the optimal plan would move than the greedy plan."""
    return compute_optimality_gap(
        build_planning_model(load_extracts(spark, data_dir), run_date)
    )


def plan_best_score(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Find the plan with the highest total score for each item, within the guarded capacities."""
    return solve_best_score_plan(
        build_planning_model(load_extracts(spark, data_dir), run_date)
    )
