"""Lane network reports: effective periods, routes, connected components and planned lane usage."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.kernels.networks import label_loops
from lotflow.operators.graphs import find_connected_components, find_shortest_routes
from lotflow.operators.groups import map_groups
from lotflow.operators.lanes import (
    active_pairs,
    rename_to_route_keys,
    active_on_expr,
    get_lane_periods,
    merge_periods,
)
from lotflow.operators.scans import with_running_aggregates, sum_before
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import ITEM_KEY, MOVE_QTY, ROUTE_KEY
from lotflow.session import run_concurrently
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE, load


def get_network_edges(lanes: DataFrame, run_date: date) -> DataFrame:
    """Return directed edges for the lanes active on the run date, excluding empty branch codes."""
    return active_pairs(lanes, run_date).filter("from_branch <> '' AND to_branch <> ''")


def aggregate_route_volumes(moves: DataFrame) -> DataFrame:
    """Aggregate move count and quantity by source and destination branch."""
    return moves.groupBy(*ROUTE_KEY).agg(
        *named_columns(move_count="count(*)", moved_qty=f"sum({MOVE_QTY})")
    )


def compute_lane_load(volumes: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each branch pair's volume to every leg of its route. An unrouted pair produces a single row."""
    volumes_with_routes = with_columns(
        volumes.join(rename_to_route_keys(routes), ROUTE_KEY, "left"),
        routed="route IS NOT NULL",
        route="coalesce(route, array(source_branch, destination_branch))",
    )
    legs = with_columns(
        volumes_with_routes, leg="explode(sequence(1, size(route) - 1))"
    )
    return legs.groupBy(
        *named_columns(from_branch="route[leg - 1]", to_branch="route[leg]"), "routed"
    ).agg(
        *named_columns(
            move_count="sum(move_count)",
            direct_qty="sum(IF(size(route) = 2, moved_qty, 0D))",
            relayed_qty="sum(IF(size(route) > 2, moved_qty, 0D))",
        )
    )


def find_branch_components(extracts: Extracts, run_date: date) -> DataFrame:
    """Label each branch with its strongly (`mutual_group`) and weakly (`island`) connected components."""
    edges = get_network_edges(extracts.lanes, run_date).toDF("tail", "head")
    branch_dfs = [
        edges.selectExpr("explode(array(tail, head)) AS branch_code"),
        extracts.supply,
        extracts.demand,
    ]
    branches = (
        union_all(df.select("branch_code") for df in branch_dfs)
        .filter("branch_code <> ''")
        .distinct()
    )
    labelled = branches.join(
        find_connected_components(edges).withColumnRenamed("node", "branch_code"),
        "branch_code",
        "left",
    )
    components = materialize(
        labelled.selectExpr(
            "branch_code",
            "coalesce(strong, branch_code) AS mutual_group",
            "coalesce(weak, branch_code) AS island",
        )
    )
    strong_sizes = components.groupBy("mutual_group").agg(
        *named_columns(mutual_size="count(*)")
    )
    weak_sizes = components.groupBy("island").agg(
        *named_columns(island_size="count(*)")
    )
    components_with_sizes = components.join(strong_sizes, "mutual_group").join(
        weak_sizes, "island"
    )
    return components_with_sizes.select(
        "branch_code", "mutual_group", "mutual_size", "island", "island_size"
    )


def rank_missing_lanes(moves: DataFrame, lanes: DataFrame, run_date: date) -> DataFrame:
    """Rank branch pairs that have moves but no active lane by quantity, and include their lane status."""
    pairs = materialize(
        moves.filter("active_lane_flag = 0")
        .groupBy(*ROUTE_KEY)
        .agg(
            *named_columns(
                move_count="count(*)",
                item_count="count(DISTINCT sku_number, sku_source)",
                moved_qty=f"sum({MOVE_QTY})",
            )
        )
    )
    ranks = with_running_aggregates(
        pairs.groupBy("moved_qty").count(),
        ["moved_qty desc"],
        larger=sum_before("count"),
    )
    latest_starts = (
        rename_to_route_keys(get_lane_periods(lanes))
        .groupBy(*ROUTE_KEY)
        .agg(*named_columns(last_start="max(effective_from)"))
    )
    reverse_lanes = active_pairs(lanes, run_date).selectExpr(
        "to_branch AS source_branch",
        "from_branch AS destination_branch",
        "true AS has_reverse",
    )
    return (
        pairs.join(ranks, "moved_qty")
        .join(latest_starts, ROUTE_KEY, "left")
        .join(reverse_lanes, ROUTE_KEY, "left")
        .selectExpr(
            *pairs.columns,
            "larger + 1 AS volume_rank",
            f"""CASE WHEN last_start IS NULL THEN 'never' WHEN last_start > DATE '{run_date}' THEN 'upcoming'
                     ELSE 'ended' END AS lane_state""",
            "has_reverse IS TRUE AS reverse_active",
        )
    )


def get_expiring_lane_volumes(
    volumes: DataFrame, lanes: DataFrame, run_date: date, within_days: int
) -> DataFrame:
    """Return volumes on lanes that expire in the next `within_days` days with no contiguous renewal."""
    merged_periods = with_columns(
        rename_to_route_keys(merge_periods(get_lane_periods(lanes))),
        run_date=f"DATE '{run_date}'",
    )
    lane_expiry = merged_periods.groupBy(*ROUTE_KEY).agg(
        *named_columns(
            lane_ends_on=f"max(IF({active_on_expr('run_date')}, effective_thru, NULL))",
            days_left="datediff(lane_ends_on, max(run_date))",
            reopens_on="min(IF(effective_from > run_date, effective_from, NULL))",
        )
    )
    return lane_expiry.filter(f"days_left <= {within_days}").join(volumes, ROUTE_KEY)


def find_circular_flows(moves: DataFrame) -> DataFrame:
    """Find each item's branch-to-branch flows that are part of a cycle of any length."""
    flows = moves.groupBy(*ITEM_KEY, *ROUTE_KEY).agg(
        *named_columns(flow_qty=f"sum({MOVE_QTY})")
    )
    schema = with_columns(flows, loop_branch="source_branch", loop_size="0L").schema
    return map_groups(flows, ITEM_KEY, partial(label_loops, ITEM_KEY), schema)


def lane_period_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent lane periods so that the lane join cannot duplicate candidates."""
    return merge_periods(get_lane_periods(load(spark, data_dir, "supply_lanes")))


def lane_shortest_routes(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Find all-pairs shortest paths, by number of legs, over the active lanes."""
    return find_shortest_routes(
        get_network_edges(load(spark, data_dir, "supply_lanes"), run_date)
    )


def routed_lane_load(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Route planned moves over active lanes, using multiple legs where needed, and sum the load per lane."""
    volumes, routes = run_concurrently(
        spark,
        lambda: materialize(
            aggregate_route_volumes(
                compute_guarded_moves(load_extracts(spark, data_dir), run_date)
            )
        ),
        lambda: lane_shortest_routes(spark, data_dir, run_date),
    )
    return compute_lane_load(volumes, routes)


def lane_network_components(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Find connected components to identify mutually reachable and isolated branches."""
    return find_branch_components(load_extracts(spark, data_dir), run_date)


def missing_lane_ranking(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Rank branch pairs by the volume planned without an active lane, to decide which lanes to open or renew."""
    extracts = load_extracts(spark, data_dir)
    return rank_missing_lanes(
        compute_guarded_moves(extracts, run_date, "active_lane_flag"),
        extracts.lanes,
        run_date,
    )


def ending_lane_exposure(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXTRACT_DATE,
    within_days: int = 90,
) -> DataFrame:
    """Report the planned volume on lanes that expire soon, so that they can be renewed in time."""
    extracts = load_extracts(spark, data_dir)
    volumes = aggregate_route_volumes(compute_guarded_moves(extracts, run_date))
    return get_expiring_lane_volumes(volumes, extracts.lanes, run_date, within_days)


def circular_moves(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Detect cycles of any length in each item's planned transfers."""
    return find_circular_flows(
        compute_guarded_moves(load_extracts(spark, data_dir), run_date)
    )
