"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from lotflow.sources.scratch import materialize

# Maximum number of key values to collect to the driver for predicate pushdown.
_MAX_PUSHDOWN_VALUES = 1_000


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate with one row per key.

    Adaptive execution can't split a skewed key while an aggregate feeds the join directly, so the
    aggregate is materialized first. Spark then knows its size: it broadcasts a small one, and otherwise
    shuffles both sides and splits the skewed keys across tasks.
    """
    return rows.join(materialize(summary), list(keys), how)


def semi_join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` also occur in `lookup`. Null keys match each other.

    Adaptive execution never splits the right side of a semi-join, so it is reduced to its distinct keys first.
    """
    return join_null_safe(rows, lookup.selectExpr(*keys).distinct(), keys, "semi")


def build_key_pushdown_filter(lookup: DataFrame, key: str) -> Column:
    """Build a predicate matching the values of `key` in `lookup`, or all rows if there are too many values.

    Unlike a join, it is pushed down to the Parquet scan, which skips most pages if the table is sorted by `key`.
    """
    values = [
        row[0] for row in lookup.select(key).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return lit(True)
    predicate = col(key).isin([value for value in values if value is not None])
    return predicate | col(key).isNull() if None in values else predicate


def semi_join_with_pushdown(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `semi_join_null_safe` with predicate pushdown, to look up a few keys in a large table with key-sorted files."""
    return semi_join_null_safe(
        rows.filter(build_key_pushdown_filter(lookup, keys[0])), lookup, keys
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join on `keys` using null-safe equality. `also` is an additional SQL join condition.

    The key columns appear once, with the left side's values, so `how` must be inner, left, semi or anti.
    """
    key_aliases = {key: f"right_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in key_aliases.items()), f"({also})"]
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )
