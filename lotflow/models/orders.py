"""Models trained on historical transfer orders to predict acceptance, transit time and payoff."""

import math
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.calendar import MICROS_PER_DAY, utc_midnight, within_days
from lotflow.functions.columns import with_columns, named_columns
from lotflow.models.linear import LinearSpec, finite_or, signed_log
from lotflow.operators.candidates import build_planning_model, prepare_lots
from lotflow.operators.joins import join_summary
from lotflow.operators.lanes import get_lane_periods
from lotflow.operators.moves import GUARDED_RULES, choose_moves
from lotflow.reports.orders import (
    TRANSIT_HOURS_EXPR,
    USAGE_WINDOW_DAYS,
    with_order_lanes,
)
from lotflow.reports.usage import counted_transactions, sum_usage_in_windows
from lotflow.schema import ITEM_KEY, MOVE_KEY, MOVE_QTY, POSITION_KEY
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import EXTRACT_DATE, load

# Models are trained on orders before this date and score the remaining orders.
TRAINING_CUTOFF = date(2025, 4, 1)

# Days allowed for delivery, in addition to the usage window, before an order is used for training.
DELIVERY_ALLOWANCE_DAYS = 14

_DAY_BUCKETS = (0, 30, 60, 90, 120, 180, 365)

# A branch is a hub if it is the highest-degree neighbour of at least this many branches.
_MIN_HUB_DEGREE = 3

_BRANCH_FEATURES = {
    "source": "source_branch",
    "destination": "destination_branch",
    "lane": "double(active_lane_flag)",
}
_CORRIDOR_EXPR = "concat_ws('-', array_sort(array(source_region, destination_region)))"

# Use only features available on the proposal date to avoid data leakage.
_PROPOSAL_FEATURES = _BRANCH_FEATURES | {
    "sku_source": "sku_source",
    "quantity": signed_log("ordered_qty"),
    "unit_cost": signed_log("unit_cost_pmar_amount"),
    "is_unpriced": "double(unit_cost_pmar_amount IS NULL)",
    "days_left": "string("
    + " + ".join(f"int(days_to_dnsa >= {days})" for days in _DAY_BUCKETS)
    + ")",
    "source_score": finite_or("source_candidate_score"),
    "destination_score": finite_or("destination_candidate_score"),
    "is_unscored": "double(destination_candidate_score IS NULL)",
}

ACCEPTANCE_SPEC = LinearSpec(
    features=_PROPOSAL_FEATURES,
    label="CASE decision WHEN 'accepted' THEN true WHEN 'rejected' THEN false END",
    is_binary=True,
    untrained=0.5,
    width=4096,
)

# The label is log-transformed, which keeps predicted hours positive and near the median.
TRANSIT_SPEC = LinearSpec(
    features=_BRANCH_FEATURES
    | {
        "corridor": _CORRIDOR_EXPR,
        "corridor_lane": f"concat({_CORRIDOR_EXPR}, ':', active_lane_flag)",
    },
    label=f"ln({TRANSIT_HOURS_EXPR})",
    is_binary=False,
    untrained=math.log(48),
    ridge=1.0,
)

# The label is true if the transfer was accepted and the destination then used at least half the ordered quantity.
PAYOFF_SPEC = LinearSpec(
    features=_PROPOSAL_FEATURES
    | {
        "recent_usage": signed_log("recent_usage"),
        "is_used": "double((recent_usage > 0) IS TRUE)",
    },
    label="""CASE decision WHEN 'accepted' THEN (2 * later_usage >= ordered_qty) IS TRUE
                           WHEN 'rejected' THEN false END""",
    is_binary=True,
    untrained=0.5,
    width=4096,
)


def predict_acceptance(
    orders: DataFrame, lanes: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on orders proposed before `cutoff` and predict acceptance for those proposed on or after it."""
    orders = with_order_lanes(orders, lanes)
    model = ACCEPTANCE_SPEC.train_and_store(
        orders.filter(f"run_date < DATE '{cutoff}'"), model_path
    )
    orders_to_score = orders.filter(f"run_date >= DATE '{cutoff}'")
    return ACCEPTANCE_SPEC.predict(model, orders_to_score, "accept_probability").select(
        "order_id", "accept_probability"
    )


def derive_regions_from_lanes(lanes: DataFrame, as_of_date: date) -> DataFrame:
    """Map each `branch_code` with a lane opened by `as_of_date` to its hub, returned as `region`."""
    opened_lanes = get_lane_periods(lanes).filter(
        f"effective_from <= DATE '{as_of_date}'"
    )
    edges = opened_lanes.selectExpr(
        "stack(2, from_branch, to_branch, to_branch, from_branch) AS (branch_code, neighbour)"
    )
    edges_with_degree = with_columns(
        edges.distinct(), degree="count(*) OVER (PARTITION BY neighbour)"
    )
    branch_hubs = edges_with_degree.groupBy("branch_code").agg(
        *named_columns(hub="max(struct(degree, neighbour)).neighbour")
    )
    spoke_counts = branch_hubs.groupBy(*named_columns(branch_code="hub")).agg(
        *named_columns(spokes="count(*)")
    )
    region_expr = f"IF(spokes >= {_MIN_HUB_DEGREE}, branch_code, hub) AS region"
    return branch_hubs.join(spoke_counts, "branch_code", "left").selectExpr(
        "branch_code", region_expr
    )


def predict_transit(
    orders: DataFrame,
    lanes: DataFrame,
    cutoff: date,
    model_path: str,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Train on orders delivered before `cutoff` and predict transit hours for those shipped on or after it.

    `regions` maps `branch_code` to `region`. If omitted, regions are derived from the hubs in the lane network.
    """
    regions = derive_regions_from_lanes(lanes, cutoff) if regions is None else regions
    regions = materialize(
        regions.groupBy("branch_code").agg(*named_columns(region="string(min(region))"))
    )
    orders = with_order_lanes(orders, lanes)
    for side in ("source", "destination"):
        orders = orders.join(
            regions.toDF(f"{side}_branch", f"{side}_region"), f"{side}_branch", "left"
        )
    model = TRANSIT_SPEC.train_and_store(
        orders.filter(f"delivered_at < {utc_midnight(cutoff)}"), model_path
    )
    orders_to_score = orders.filter(f"shipped_at >= {utc_midnight(cutoff)}")
    return TRANSIT_SPEC.predict(model, orders_to_score, "log_hours").selectExpr(
        "order_id", "exp(log_hours) AS predicted_hours"
    )


def compute_order_outcomes(
    orders: DataFrame, lanes: DataFrame, transactions: DataFrame, run_date: date
) -> DataFrame:
    """Return orders old enough to have an outcome, with the destination's `recent_usage` and `later_usage`."""
    delivery_cutoff = run_date - timedelta(days=USAGE_WINDOW_DAYS)
    matured_orders = orders.filter(
        f"run_date <= DATE '{delivery_cutoff - timedelta(days=DELIVERY_ALLOWANCE_DAYS)}' "
        f"AND coalesce(delivered_at <= {utc_midnight(delivery_cutoff)}, true)"
    )
    lookback_start_expr = f"timestamp_micros((unix_date(run_date) - {USAGE_WINDOW_DAYS}) * {MICROS_PER_DAY})"
    windows = matured_orders.selectExpr(
        "order_id",
        *ITEM_KEY,
        "destination_branch AS branch_code",
        f"stack(2, false, {lookback_start_expr}, true, delivered_at) AS (is_later, window_start)",
    ).filter("window_start IS NOT NULL")
    usage = sum_usage_in_windows(
        windows, ["order_id", "is_later"], transactions, USAGE_WINDOW_DAYS
    )
    usage_by_order = usage.groupBy("order_id").agg(
        *named_columns(
            recent_usage="max(IF(is_later, NULL, used_qty))",
            later_usage="max(IF(is_later, used_qty, NULL))",
        )
    )
    return with_order_lanes(matured_orders, lanes).join(usage_by_order, "order_id")


def plan_by_payoff(
    extracts: Extracts,
    orders: DataFrame,
    transactions: DataFrame,
    run_date: date,
    model_path: str,
) -> DataFrame:
    """Build the guarded plan, allocating each item's candidates by descending `payoff_probability`."""
    supply, demand, lanes = extracts.for_planning()
    model = PAYOFF_SPEC.train_and_store(
        compute_order_outcomes(orders, lanes, transactions, run_date), model_path
    )

    is_recent = within_days(
        "used_at", run_date - timedelta(days=USAGE_WINDOW_DAYS), run_date
    )
    recent_usage = counted_transactions(transactions).filter(
        f"quantity > 0 AND {is_recent}"
    )
    demand = join_summary(
        demand,
        recent_usage.groupBy(*POSITION_KEY).agg(*named_columns(usage="sum(quantity)")),
        POSITION_KEY,
        "left",
    )
    max_move_qty_expr = "greatest(least(source_feasible_move_qty_row, destination_max_available_to_receive), 0D)"
    proposal_exprs = [
        "destination_usage AS recent_usage",
        f"{max_move_qty_expr} AS ordered_qty",
    ]

    lots = with_columns(prepare_lots(supply), source_branch="branch_code")
    needs = with_columns(demand, destination_branch="branch_code")
    lots = PAYOFF_SPEC.weigh(
        model, lots, ["source", "sku_source", "days_left"], "weight"
    ).drop("source_branch")
    needs = PAYOFF_SPEC.weigh(model, needs, ["destination"], "weight").drop(
        "destination_branch"
    )
    weight_expr = "source_weight + destination_weight AS weight"
    candidates = build_planning_model(
        Extracts(lots, needs, lanes), run_date, [*proposal_exprs, weight_expr]
    )
    scored = candidates.map(
        lambda df: PAYOFF_SPEC.predict(
            model, df, "payoff_probability", weighed="weight"
        )
    )
    rules = replace(GUARDED_RULES, precedence="-payoff_probability")
    return choose_moves(scored, rules, [*MOVE_KEY, MOVE_QTY, "payoff_probability"])


def order_acceptance_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the acceptance probability of proposed transfers from planners' past decisions."""
    orders = load(spark, data_dir, "transfer_orders")
    lanes = load(spark, data_dir, "supply_lanes")
    return predict_acceptance(
        orders, lanes, cutoff, new_scratch_path(spark, "acceptance-model")
    )


def transit_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict transit times between branches to give planners an expected arrival time."""
    orders = load(spark, data_dir, "transfer_orders")
    lanes = load(spark, data_dir, "supply_lanes")
    return predict_transit(
        orders, lanes, cutoff, new_scratch_path(spark, "transit-model")
    )


def learned_priority_plan(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Build a plan that prioritizes transfers by predicted payoff instead of the fixed scores."""
    orders = load(spark, data_dir, "transfer_orders")
    transactions = load(spark, data_dir, "usage_transactions")
    model_path = new_scratch_path(spark, "payoff-model")
    return plan_by_payoff(
        load_extracts(spark, data_dir), orders, transactions, run_date, model_path
    )
