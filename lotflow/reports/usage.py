"""Usage metrics computed from raw transactions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.calendar import (
    MICROS_PER_DAY,
    utc_midnight,
    month_start,
    period_number,
    utc_date,
    week_start,
    within_days,
)
from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.functions.sketches import distinct_sketch
from lotflow.operators.groups import Groups
from lotflow.operators.scans import min_before, scan, sum_before
from lotflow.schema import ITEM_KEY, POSITION_KEY
from lotflow.sources.tables import EXTRACT_DATE, load

WEEKS_PER_YEAR = 52


def counted_transactions(
    transactions: DataFrame, keys: Sequence[str] = tuple(POSITION_KEY)
) -> DataFrame:
    """Return deduplicated transactions with a non-null ID, timestamp, `keys` and quantity."""
    return (
        transactions.selectExpr("txn_id", "used_at", *keys, "quantity")
        .dropna()
        .distinct()
    )


def compute_trailing_usage(transactions: DataFrame, run_date: date) -> DataFrame:
    """Return each position's usage, net of returns, over the 52 and 26 weeks before the run date."""
    year_start, half_year_start = (
        run_date - timedelta(weeks=weeks)
        for weeks in (WEEKS_PER_YEAR, WEEKS_PER_YEAR // 2)
    )
    year_transactions = counted_transactions(transactions).filter(
        within_days("used_at", year_start, run_date)
    )
    # A year has fewer than 64 weeks or months, so a bitmask counts them without the shuffle of a distinct count.
    week_index = (
        f"datediff({week_start('used_at')}, trunc(DATE '{year_start}', 'week')) div 7"
    )
    month_index = (
        f"months_between({month_start('used_at')}, trunc(DATE '{year_start}', 'month'))"
    )
    active_period_exprs = {
        name: f"bigint(bit_count(bit_or(IF(quantity > 0, shiftleft(1L, int({bit_index})), 0L))))"
        for name, bit_index in (
            ("active_weeks", week_index),
            ("active_months", month_index),
        )
    }
    return year_transactions.groupBy(*POSITION_KEY).agg(
        *named_columns(
            usage_12m="sum(quantity)",
            usage_6m=f"sum(IF(used_at >= {utc_midnight(half_year_start)}, quantity, 0D))",
            weekly_usage=f"sum(quantity) / {WEEKS_PER_YEAR}",
            **active_period_exprs,
            last_used_on=f"max(IF(quantity > 0, {utc_date('used_at')}, NULL))",
        )
    )


def sum_usage_in_windows(
    windows: DataFrame, keys: Sequence[str], transactions: DataFrame, window_days: int
) -> DataFrame:
    """For each window identified by `keys`, sum its position's usage over `window_days` from `window_start`.

    To avoid a range join, time is bucketed into periods of the window length, so each window spans a
    suffix of one period and a prefix of the next. Each period is scanned in both directions, and a window
    adds one running total from each of its two periods. No value outside the window enters its sum.
    """
    window_micros = window_days * MICROS_PER_DAY

    def stack_scan_keys(
        timestamp_column: str, period_offset: int, micros_offset: int
    ) -> str:
        period_expr = period_number(timestamp_column, window_micros)
        micros_expr = f"unix_micros({timestamp_column})"
        backward_keys = f"{period_expr}, true, -{micros_expr}"
        forward_keys = (
            f"{period_expr} + {period_offset}, false, {micros_expr} + {micros_offset}"
        )
        return f"stack(2, {backward_keys}, {forward_keys}) AS (period, is_backwards, moment)"

    positive_transactions = counted_transactions(transactions).filter("quantity > 0")
    usage_events = positive_transactions.selectExpr(
        *POSITION_KEY, "used_at", "quantity", stack_scan_keys("used_at", 0, 0)
    )
    window_bounds = windows.selectExpr(
        *POSITION_KEY, *keys, stack_scan_keys("window_start", 1, window_micros - 1)
    )
    running_totals = scan(
        Groups.of(
            union_all([usage_events, window_bounds]),
            [*POSITION_KEY, "period", "is_backwards"],
        ),
        ["moment", "quantity"],
        txn_count=sum_before("int(quantity IS NOT NULL)"),
        used_qty=sum_before("quantity"),
        first_used_at=min_before("used_at"),
    )
    partial_totals = running_totals.rows().filter("quantity IS NULL").groupBy(*keys)
    return partial_totals.agg(
        *named_columns(
            txn_count="sum(txn_count)",
            used_qty="sum(used_qty)",
            first_used_at="min(first_used_at)",
        )
    )


def estimate_monthly_active_items(
    transactions: DataFrame, months: int = 6
) -> DataFrame:
    """Estimate distinct items per branch and month with usage, for that month and for the trailing `months`.

    One HLL sketch is built per branch and month, and the sketches are merged for the trailing estimates.
    """
    positive_transactions = counted_transactions(transactions).filter("quantity > 0")
    monthly_sketches = positive_transactions.groupBy(
        "branch_code", *named_columns(month=month_start("used_at"))
    ).agg(*named_columns(txn_count="count(*)", items=distinct_sketch(*ITEM_KEY)))
    exploded_sketches = with_columns(
        monthly_sketches, age=f"explode(sequence(0, {months - 1}))"
    )
    trailing_estimates = exploded_sketches.groupBy(
        "branch_code", *named_columns(month_start="add_months(month, age)")
    ).agg(
        *named_columns(
            txn_count="max(IF(age = 0, txn_count, NULL))",
            month_items="max(IF(age = 0, hll_sketch_estimate(items), NULL))",
            trailing_items="hll_sketch_estimate(hll_union_agg(items))",
        )
    )
    return trailing_estimates.filter("txn_count IS NOT NULL")


def usage_figures(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Recompute the extracts' trailing usage metrics from raw transactions."""
    return compute_trailing_usage(load(spark, data_dir, "usage_transactions"), run_date)


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct items used per branch and month, over a rolling six-month window."""
    return estimate_monthly_active_items(load(spark, data_dir, "usage_transactions"))
