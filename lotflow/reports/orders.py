"""Reports on historical transfer orders: lane performance, post-delivery usage and lot lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotflow.functions.calendar import hours_between
from lotflow.functions.columns import with_columns, named_columns
from lotflow.functions.parsing import nan_to_null
from lotflow.operators.candidates import with_lane_flag
from lotflow.operators.graphs import find_roots
from lotflow.operators.groups import Groups
from lotflow.operators.lanes import active_on_expr, get_lane_periods, merge_periods
from lotflow.operators.scans import exact_median, last_before, scan
from lotflow.reports.usage import sum_usage_in_windows
from lotflow.schema import ITEM_KEY, POSITION_KEY
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import load

# Null unless the order was delivered strictly after it shipped.
TRANSIT_HOURS_EXPR = f"IF(delivered_at > shipped_at, {hours_between('shipped_at', 'delivered_at')}, NULL)"

USAGE_WINDOW_DAYS = 91


def with_order_lanes(orders: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add `active_lane_flag`: whether an order's route had an active lane on the order's run date.

    Periods are merged first, so each order matches at most one. This allows a left join, where
    Spark can split a skewed route across tasks; it cannot do so in an existence join.
    """
    periods = materialize(merge_periods(get_lane_periods(lanes)))
    join_condition = f"from_branch = source_branch AND to_branch = destination_branch AND {active_on_expr('run_date')}"
    return with_lane_flag(orders.join(periods, expr(join_condition), "left")).drop(
        *periods.columns
    )


def compute_lane_performance(orders: DataFrame, lanes: DataFrame) -> DataFrame:
    """Compute order counts, acceptance rate and median transit time by source branch and lane flag."""
    keys = ["source_branch", "active_lane_flag"]
    flagged_orders = materialize(
        with_order_lanes(orders, lanes).selectExpr(
            *keys, "decision", f"{TRANSIT_HOURS_EXPR} AS hours"
        )
    )
    counts = flagged_orders.groupBy(*keys).agg(
        *named_columns(
            order_count="count(*)",
            accepted_count="count_if(decision = 'accepted')",
            rejected_count="count_if(decision = 'rejected')",
            acceptance_rate="try_divide(accepted_count, accepted_count + rejected_count)",
            timed_count="count(hours)",
        )
    )
    medians = exact_median(flagged_orders, keys, "hours").selectExpr(
        *keys, "median AS median_transit_hours"
    )
    return counts.join(medians, keys, "left")


def compute_post_delivery_usage(
    orders: DataFrame, transactions: DataFrame, days: int = USAGE_WINDOW_DAYS
) -> DataFrame:
    """For each delivered order, sum the destination's usage of the item in the `days` after delivery."""
    deliveries = orders.filter("delivered_at IS NOT NULL").selectExpr(
        "order_id",
        f"coalesce({nan_to_null('delivered_qty')}, ordered_qty) AS arrived_qty",
        *ITEM_KEY,
        "destination_branch AS branch_code",
        "delivered_at AS window_start",
    )
    usage = sum_usage_in_windows(
        deliveries, ["order_id", "arrived_qty"], transactions, days
    )
    return with_columns(usage, unused_qty="greatest(arrived_qty - used_qty, 0D)").drop(
        "arrived_qty"
    )


def trace_lot_lineage(orders: DataFrame) -> DataFrame:
    """Link each delivered order to the latest prior delivery of its lot to its source, and to the root order."""
    deliveries = orders.filter("lot_number IS NOT NULL AND delivered_at >= shipped_at")
    events_expr = "stack(2, source_branch, shipped_at, false, destination_branch, delivered_at, true)"
    events = deliveries.selectExpr(
        *ITEM_KEY,
        "lot_number",
        "order_id",
        f"{events_expr} AS (branch_code, moment, is_arrival)",
    )
    events_with_parent = scan(
        Groups.of(events, [*POSITION_KEY, "lot_number"]),
        ["moment", "is_arrival", "order_id"],
        parent=last_before("IF(is_arrival, order_id, NULL)"),
    )
    parent_links = materialize(
        events_with_parent.rows()
        .filter("NOT is_arrival")
        .selectExpr("order_id AS node", "parent")
    )
    return (
        deliveries.selectExpr("order_id AS node", "destination_branch")
        .join(parent_links, "node")
        .join(find_roots(parent_links), "node")
        .join(
            deliveries.selectExpr("order_id AS root", "source_branch AS origin_branch"),
            "root",
        )
        .selectExpr(
            "node AS order_id",
            "parent AS previous_order_id",
            "root AS first_order_id",
            "origin_branch",
            "depth + 1 AS hop_number",
            "destination_branch = origin_branch AS back_at_origin",
        )
    )


def order_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical acceptance rates and transit times to assess whether the lane bonus is justified."""
    return compute_lane_performance(
        load(spark, data_dir, "transfer_orders"), load(spark, data_dir, "supply_lanes")
    )


def usage_after_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report destination usage in the 13 weeks after delivery to assess whether past transfers were needed."""
    orders = load(spark, data_dir, "transfer_orders")
    transactions = load(spark, data_dir, "usage_transactions")
    return compute_post_delivery_usage(orders, transactions)


def lot_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delivered lot to its origin to identify repeatedly transferred stock."""
    return trace_lot_lineage(load(spark, data_dir, "transfer_orders"))
