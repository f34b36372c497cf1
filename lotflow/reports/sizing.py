"""Workload sizing reports, computed from positions without generating candidates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, try_divide

from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.functions.parsing import is_finite, nan_to_null
from lotflow.functions.sketches import distinct_sketch
from lotflow.operators.candidates import (
    attach_lanes,
    prepare_lots,
    prepare_needs,
    with_lane_flag,
)
from lotflow.operators.lanes import count_active_periods
from lotflow.schema import ITEM_KEY, POSITION_KEY
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE, load


def _pair_positions(
    senders: DataFrame, receivers: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Join two tables with one row per position on the item key, giving at most one row per item and route."""
    pairs = senders.withColumnRenamed("branch_code", "source_branch_code").join(
        receivers.withColumnRenamed("branch_code", "destination_branch_code"), ITEM_KEY
    )
    cross_branch_pairs = pairs.filter("source_branch_code <> destination_branch_code")
    return with_lane_flag(attach_lanes(cross_branch_pairs, materialize(lanes)))


def compute_fanout_by_item(extracts: Extracts, run_date: date) -> DataFrame:
    """Return each item's extract row counts, candidate count and share of all candidates."""
    senders = (
        extracts.supply.dropna(subset=ITEM_KEY)
        .groupBy(*POSITION_KEY)
        .agg(*named_columns(supply_rows="count(*)"))
    )
    receivers = (
        extracts.demand.dropna(subset=ITEM_KEY)
        .groupBy(*POSITION_KEY)
        .agg(*named_columns(demand_rows="count(*)"))
    )
    lanes = count_active_periods(extracts.lanes, run_date)
    pairs = _pair_positions(senders, receivers, lanes).selectExpr(
        *ITEM_KEY,
        "supply_rows * demand_rows * coalesce(periods, 1) AS candidate_rows",
        "supply_rows * demand_rows * periods AS on_lane_rows",
    )
    count_columns = ["supply_rows", "demand_rows", "candidate_rows", "on_lane_rows"]
    item_counts = materialize(
        union_all([senders, receivers, pairs])
        .groupBy(*ITEM_KEY)
        .agg(*agg_each("sum", *count_columns))
    )
    total_candidates = item_counts.selectExpr("sum(candidate_rows)").scalar()
    return item_counts.withColumn(
        "candidate_share", try_divide("candidate_rows", total_candidates)
    ).fillna(0)


def find_unmatched_positions(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Return supply and demand positions with no counterpart for the item at another branch, with a reason code."""
    combined = union_all(
        df.dropna(subset=POSITION_KEY).selectExpr(
            f"'{side}' AS side",
            *POSITION_KEY,
            f"{nan_to_null(capacity_column)} AS capacity",
        )
        for side, df, capacity_column in [
            ("supply", supply, "max_available_to_move"),
            ("demand", demand, "max_available_to_receive"),
        ]
    )
    positions = combined.groupBy("side", *POSITION_KEY).agg(
        *named_columns(row_count="count(*)", capacity="max(capacity)")
    )

    def count_opposite_side(partition_keys: list[str]) -> str:
        """Build a window count of the opposite side's positions. Lots are pre-aggregated, so partitions are small."""
        window_spec = f"OVER (PARTITION BY {', '.join(partition_keys)})"
        return f"IF(side = 'supply', count_if(side = 'demand') {window_spec}, count_if(side = 'supply') {window_spec})"

    with_counts = with_columns(positions, in_sku=count_opposite_side(["sku_number"]))
    with_counts = with_columns(
        with_counts,
        in_item=count_opposite_side(ITEM_KEY),
        at_branch=count_opposite_side(POSITION_KEY),
    )
    reason_expr = "IF(in_item > 0, 'own_branch_only', IF(in_sku > 0, 'other_source_only', 'sku_absent')) AS reason"
    return with_counts.filter("in_item = at_branch").selectExpr(
        "side", *POSITION_KEY, reason_expr, "row_count", "capacity"
    )


def estimate_reach_by_receiver(extracts: Extracts, run_date: date) -> DataFrame:
    """Count eligible candidates and estimate their distinct items and lots, per receiver and lane flag.

    Each lot belongs to one position, so distinct lot counts can be estimated per position and summed.
    """
    supply, demand, lanes = extracts.for_planning()
    lots = prepare_lots(supply).filter(
        "feasible_move_qty_row > 0 AND max_available_to_move > 0"
    )
    senders = lots.groupBy(*POSITION_KEY).agg(
        *named_columns(
            supply_rows="count(*)",
            lots=f"hll_sketch_estimate({distinct_sketch('lot_number', 'inventory_location_code')})",
        )
    )
    open_demand = prepare_needs(demand).filter("max_available_to_receive > 0")
    receivers = open_demand.groupBy(*POSITION_KEY).agg(
        *named_columns(demand_rows="count(*)")
    )
    pairs = _pair_positions(senders, receivers, count_active_periods(lanes, run_date))
    return pairs.groupBy(
        *named_columns(destination_branch="destination_branch_code"), "active_lane_flag"
    ).agg(
        *named_columns(
            candidate_rows="sum(supply_rows * demand_rows * coalesce(periods, 1))",
            item_estimate=f"hll_sketch_estimate({distinct_sketch(*ITEM_KEY)})",
            lot_estimate="sum(lots)",
        )
    )


def estimate_days_left_quantiles(
    supply: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return the approximate p10, p50 and p90 of days remaining, per branch and overall (null branch)."""
    valid_lots = prepare_lots(supply).filter(
        f"branch_code IS NOT NULL AND {is_finite('days_to_dnsa')}"
    )
    quantiles_expr = f"approx_percentile(days_to_dnsa, array(0.1, 0.5, 0.9), {round(1 / rank_error)})"
    branch_quantiles = valid_lots.rollup("branch_code").agg(
        *named_columns(lot_rows="count(*)", days=quantiles_expr)
    )
    return with_columns(
        branch_quantiles, days_p10="days[0]", days_p50="days[1]", days_p90="days[2]"
    ).drop("days")


def find_heavy_hitters(supply: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return items that account for at least `min_share` of the supply rows, without counting every item.

    Rows are first counted in a fixed number of hash buckets. A heavy hitter's bucket must also meet
    the threshold, so only the items in those buckets are counted individually.
    """
    bucketed = with_columns(
        supply.selectExpr(*ITEM_KEY).dropna(),
        bucket=f"pmod(xxhash64(*), {round(20 / min_share)})",
    )
    total_rows = bucketed.count()
    is_heavy = f"count >= {min_share} * {total_rows}"
    # Safe to broadcast: at most 1 / min_share buckets can meet the threshold, regardless of table size.
    heavy_buckets = broadcast(bucketed.groupBy("bucket").count().filter(is_heavy))
    heavy_hitters = (
        bucketed.join(heavy_buckets, "bucket", "semi")
        .groupBy(*ITEM_KEY)
        .count()
        .filter(is_heavy)
    )
    return heavy_hitters.selectExpr(
        *ITEM_KEY, "count AS row_estimate", f"{total_rows}L AS total_rows"
    )


def candidate_fanout(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report candidate fan-out per item, to size a run in advance and identify skewed items."""
    return compute_fanout_by_item(load_extracts(spark, data_dir), run_date)


def unmatched_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supply with no demand at another branch, and demand with no supply at another branch."""
    return find_unmatched_positions(
        load(spark, data_dir, "supply_lots"), load(spark, data_dir, "branch_demand")
    )


def approx_branch_reach(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate how many distinct items and lots are available to each receiver, with and without a lane."""
    return estimate_reach_by_receiver(load_extracts(spark, data_dir), run_date)


def approx_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of days remaining on lots, per branch and for the whole network."""
    return estimate_days_left_quantiles(load(spark, data_dir, "supply_lots"))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quickly find the items that account for a large share of the supply rows and will skew a run."""
    return find_heavy_hitters(load(spark, data_dir, "supply_lots"))
