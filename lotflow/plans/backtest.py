"""Backtest weekly transfers by replaying historical usage against current stock, with and without them.

Spark aggregates lots by position and transactions by week. This bounds each item's row count by its
number of branches, regardless of input size. Items are then simulated in parallel.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.calendar import utc_date, within_days
from lotflow.functions.columns import named_columns
from lotflow.functions.parsing import is_finite, is_positive
from lotflow.kernels.weeks import RESULT_COLUMNS, replay_items
from lotflow.operators.groups import map_groups
from lotflow.operators.joins import join_summary
from lotflow.operators.lanes import active_on_expr, get_lane_periods
from lotflow.reports.usage import counted_transactions
from lotflow.schema import ITEM_KEY, LANE_KEY, POSITION_KEY
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.tables import load

FIRST_MONDAY = date(2024, 1, 1)


def backtest_transfers(
    extracts: Extracts, transactions: DataFrame, first_day: date, weeks: int
) -> DataFrame:
    """Simulate `weeks` weeks from `first_day` for each position in either extract, ignoring lots and purchases.

    Transfers run at the start of each week. A position with supply rows offers the stock above both its
    protected quantity and its target, and a position below target requests the shortfall. Pairs are allocated
    by source score, then destination score (plus 1 for an active lane), then branch. The week's usage is then
    deducted from stock, and unmet usage is lost. Each input metric is the position's maximum finite value, floored at 0.

    Returns per-position totals: `used_qty`, `sent_qty`, `received_qty`, `lost_qty`, `lost_without_qty`
    (the no-transfer baseline) and `closing_qty`.
    """
    period_filter = within_days(
        "used_at", first_day, first_day + timedelta(weeks=weeks)
    )
    valid_transactions = counted_transactions(transactions).filter(
        f"{is_positive('quantity')} AND {period_filter}"
    )
    weekly_groups = valid_transactions.groupBy(
        *POSITION_KEY,
        *named_columns(
            week=f"datediff({utc_date('used_at')}, DATE '{first_day}') div 7"
        ),
    )
    usage = (
        weekly_groups.agg(*named_columns(units="sum(quantity)"))
        .groupBy(*POSITION_KEY)
        .agg(*named_columns(usage=_collect_map_expr("week, units")))
    )
    positions = _build_positions(extracts).join(usage, POSITION_KEY, "left")
    positions = join_summary(
        positions,
        _lanes_by_sender(extracts.lanes, first_day, weeks),
        ["branch_code"],
        "left",
    )
    # A hub has many lanes, so keep only those to branches with a positive target for the item.
    receivers_expr = f"collect_list(IF(target > 0, branch_code, NULL)) OVER (PARTITION BY {', '.join(ITEM_KEY)}) AS receivers"
    item_lanes_expr = "map_filter(lanes, (branch, active) -> array_contains(receivers, branch)) AS lanes"
    positions = positions.selectExpr("*", receivers_expr).selectExpr(
        "* EXCEPT (lanes, receivers)", item_lanes_expr
    )
    schema = positions.selectExpr(
        *POSITION_KEY, *(f"stock AS {name}" for name in RESULT_COLUMNS)
    ).schema
    return map_groups(
        positions, ITEM_KEY, partial(replay_items, weeks), schema, ["branch_code"]
    )


def _collect_map_expr(key_value_sql: str) -> str:
    return f"map_from_entries(collect_list(struct({key_value_sql})))"


def _build_positions(extracts: Extracts) -> DataFrame:
    def aggregate_by_position(extract: DataFrame, **columns: str) -> DataFrame:
        max_exprs = {
            name: f"greatest(max(IF({is_finite(column)}, {column}, NULL)), 0D)"
            for name, column in columns.items()
        }
        return (
            extract.dropna(subset=POSITION_KEY)
            .groupBy(*POSITION_KEY)
            .agg(*named_columns(**max_exprs))
        )

    supply = aggregate_by_position(
        extracts.supply,
        held="total_net_available_after_unallocated_so",
        protected="source_protected_quantity",
        supply_score="candidate_score",
    )
    demand = aggregate_by_position(
        extracts.demand,
        available="available_quantity",
        target="destination_target_qty",
        demand_score="candidate_score",
    )
    return supply.join(demand, POSITION_KEY, "full").selectExpr(
        *POSITION_KEY,
        "coalesce(held, available) AS stock",
        "IF(held IS NULL, double('inf'), greatest(protected, target)) AS kept",
        *(
            f"coalesce({name}, 0D) AS {name}"
            for name in ("target", "supply_score", "demand_score")
        ),
    )


def _lanes_by_sender(lanes: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Build a `lanes` map per source `branch_code`, from destination to a string of weekly active flags (1 or 0)."""
    week_range_expr = f"sequence(0, {weeks - 1})"
    lane_weeks = get_lane_periods(lanes).selectExpr(
        "*", f"explode({week_range_expr}) AS week"
    )
    active_by_lane = lane_weeks.filter(
        active_on_expr(f"date_add(DATE '{first_day}', 7 * week)")
    ).groupBy(*LANE_KEY)
    active_flags_expr = f"array_join(transform({week_range_expr}, week -> int(array_contains(weeks, week))), '')"
    by_source = active_by_lane.agg(*named_columns(weeks="collect_set(week)")).groupBy(
        *named_columns(branch_code="from_branch")
    )
    return by_source.agg(
        *named_columns(lanes=_collect_map_expr(f"to_branch, {active_flags_expr}"))
    )


def transfer_policy_backtest(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_MONDAY, weeks: int = 78
) -> DataFrame:
    """Replay historical usage against current stock to measure how much unmet usage weekly transfers prevent."""
    transactions = load(spark, data_dir, "usage_transactions")
    return backtest_transfers(
        load_extracts(spark, data_dir), transactions, first_day, weeks
    )
