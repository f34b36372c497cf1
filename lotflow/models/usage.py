"""Usage forecasting and item segmentation based on usage history."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotflow.functions.calendar import MICROS_PER_DAY, utc_midnight
from lotflow.functions.columns import with_columns, named_columns
from lotflow.functions.parsing import is_finite
from lotflow.reports.usage import counted_transactions
from lotflow.schema import ITEM_KEY, POSITION_KEY
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import load

FORECAST_CUTOFF = date(2025, 6, 2)
PERIOD_DAYS = 28

_BACKTEST_PERIODS = 3
_DECAYS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)

_GRID_CELLS_PER_STDDEV = 10
_CLUSTERING_TASKS = 4


def _filter_valid_usage(transactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counted_transactions(transactions, keys).filter(
        f"quantity > 0 AND {is_finite('quantity')}"
    )


def _exponential_smoothing_expr(
    decay: float, target_period: int, oldest_period: int
) -> str:
    """Return SQL forecasting `target_period` as a mean of all earlier periods, exponentially weighted by `decay`."""
    total_weight = sum(
        decay**age for age in range(max(1, oldest_period - target_period))
    )
    return f"({_weighted_column_name(decay, target_period)} / {total_weight}D)"


def _weighted_column_name(decay: float, target_period: int) -> str:
    return f"weighted_{_DECAYS.index(decay)}_{target_period}"


def forecast_usage(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Return last period's usage and next period's forecast and actual usage for each item used before `cutoff`.

    The forecast applies exponential smoothing to the full history, using the decay with the lowest absolute
    error across all items in the backtest periods. Period 0 starts at the cutoff and period 1 ends there.
    """
    period_micros = PERIOD_DAYS * MICROS_PER_DAY
    micros_to_horizon = f"(unix_micros({utc_midnight(cutoff)}) + {period_micros - 1} - unix_micros(used_at))"
    usage = with_columns(
        _filter_valid_usage(transactions, ITEM_KEY).filter(f"{micros_to_horizon} >= 0"),
        period=f"{micros_to_horizon} div {period_micros}",
    )
    target_periods = range(_BACKTEST_PERIODS + 1)
    agg_exprs = {
        f"qty_{target}": f"sum(IF(period = {target}, quantity, 0D))"
        for target in target_periods
    }
    for decay, target in product(_DECAYS, target_periods):
        weighted_qty_expr = f"quantity * pow({decay}D, period - {target + 1})"
        agg_exprs[_weighted_column_name(decay, target)] = (
            f"sum(IF(period > {target}, {weighted_qty_expr}, 0D))"
        )
    item_usage = materialize(
        usage.groupBy(*ITEM_KEY)
        .agg(*named_columns(oldest="max(period)", **agg_exprs))
        .filter("oldest > 0")
    )
    oldest_period = item_usage.selectExpr("coalesce(max(oldest), 0)").first()[0]

    def backtest_error_expr(decay: float) -> str:
        abs_errors = (
            f"abs(qty_{target} - {_exponential_smoothing_expr(decay, target, oldest_period)})"
            for target in target_periods[1:]
        )
        return f"coalesce(sum({' + '.join(abs_errors)}), 0)"

    _, best_decay = min(
        zip(item_usage.selectExpr(*map(backtest_error_expr, _DECAYS)).first(), _DECAYS)
    )
    forecast_expr = _exponential_smoothing_expr(best_decay, 0, oldest_period)
    return item_usage.select(
        *ITEM_KEY,
        *named_columns(
            recent_qty="qty_1", actual_qty="qty_0", forecast_qty=forecast_expr
        ),
    )


def segment_items(transactions: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster items by transaction count, mean quantity and branch count, each log-transformed and standardized.

    Items are binned into a fine grid and k-means runs on the cells, weighted by item count. This makes the cost
    of an iteration independent of the number of items, and a deterministic cell order makes the segments reproducible.
    """
    feature_exprs = {
        "txn_count": "count(*)",
        "mean_qty": "avg(quantity)",
        "branch_count": "count(DISTINCT branch_code)",
    }
    items = materialize(
        _filter_valid_usage(transactions, POSITION_KEY)
        .groupBy(*ITEM_KEY)
        .agg(*named_columns(**feature_exprs))
    )
    feature_stats = items.selectExpr(
        *(f"struct(avg(ln({name})), stddev_pop(ln({name})))" for name in feature_exprs)
    ).first()
    bin_exprs = [
        (
            f"round((ln({name}) - double({mean})) / double({stddev / _GRID_CELLS_PER_STDDEV}))"
            if stddev
            else "0D"
        )
        for name, (mean, stddev) in zip(feature_exprs, feature_stats)
    ]
    binned_items = with_columns(items, cell=f"array({', '.join(bin_exprs)})")
    cells = materialize(binned_items.groupBy("cell").count())
    if cells.count() < 2:
        return with_columns(items, segment="0")

    def with_feature_vector(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(col("cell")))

    sorted_cells = cells.repartition(_CLUSTERING_TASKS, "cell").sortWithinPartitions(
        "cell"
    )
    k_means = KMeans(
        k=num_segments, seed=0, weightCol="count", predictionCol="segment", tol=0.05
    )
    model = k_means.fit(with_feature_vector(sorted_cells))
    return model.transform(with_feature_vector(binned_items)).select(
        *items.columns, "segment"
    )


def usage_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each item's usage over the next four weeks, as a forward-looking basis for stock targets."""
    return forecast_usage(load(spark, data_dir, "usage_transactions"), cutoff)


def item_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment items by usage pattern so that transfer policy can be set per segment."""
    return segment_items(load(spark, data_dir, "usage_transactions"))
