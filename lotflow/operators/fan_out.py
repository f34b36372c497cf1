"""A many-to-many join that salts skewed keys.

Adaptive execution splits a join partition based on its input size. Here the cost depends on the output
size, which is the product of a key's row counts on both sides, so keys are split based on that product.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.operators.groups import Groups, pin_keys
from lotflow.operators.joins import join_summary, build_key_pushdown_filter
from lotflow.session import max_group_rows, task_count

# Salt grid cells are hash-partitioned. Keeping them much smaller than a task balances the load.
_CELLS_PER_TASK = 128

_SALT_GRID_COLUMNS = {"left_salt": "left_parts", "right_salt": "right_parts"}


class SideAggregate(NamedTuple):
    """An extra `column` for the left side of a join, computed by applying `aggregate` to `rows` grouped by `keys`.

    `keys` must include the join keys and must not be null in `rows`.
    """

    rows: DataFrame
    keys: Sequence[str]
    column: str
    aggregate: str


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    expansion_factor: int = 1,
    copies_matter: bool = True,
    at_most: float = math.inf,
    notes: Sequence[SideAggregate] = (),
    sized_by: tuple[DataFrame, DataFrame] | None = None,
) -> Groups:
    """Inner-join on `keys`, which must be the only shared columns. Null keys never match.

    Small groups are returned partitioned by `keys`, so per-key operations need no further shuffle.

    Args:
        expansion_factor: The maximum number of rows the caller derives from a pair. Small groups still fit in a task afterwards.
        copies_matter: If False, deduplicate both sides before joining.
        at_most: A known upper bound on pairs per key, such as `max_pairs_per_key`. A low bound skips skew detection.
        notes: Side aggregates to add to the left side. For small groups, this needs no extra shuffle.
        sized_by: Two DataFrames with the same per-key row counts as the two sides, but cheaper to count.
    """
    keys, num_partitions, limit = (
        list(keys),
        task_count(left.sparkSession),
        max_group_rows(left.sparkSession) // expansion_factor,
    )
    salt_grids = (
        pin_keys(_compute_salt_grids(*(sized_by or (left, right)), keys, limit))
        if at_most > limit
        else None
    )

    def join_unsalted(
        left_df: DataFrame, right_df: DataFrame, side_aggs: Sequence[SideAggregate]
    ) -> DataFrame:
        left_df = (
            _repartition_with_aggregate(side_aggs, left_df, keys, num_partitions)
            if side_aggs
            else left_df.repartition(num_partitions, *keys)
        )
        if copies_matter:
            return left_df.join(right_df, keys)
        return left_df.distinct().join(
            right_df.repartition(num_partitions, *keys).distinct(), keys
        )

    if salt_grids is None:
        return Groups(keys, join_unsalted(left, right, notes))
    skewed_key_filter = build_key_pushdown_filter(salt_grids, keys[0])

    def salt_and_replicate(
        rows: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        """Assign each row a salt for its own side, and replicate it for every salt of the other side."""
        matched = rows.filter(skewed_key_filter).join(salt_grids, keys)
        large = matched if copies_matter else matched.distinct()
        # The salt is independent of row order, so a retried task sends each row to the same cell.
        salted = with_columns(
            large,
            **{
                salt_column: f"pmod(xxhash64(spark_partition_id(), *), {_SALT_GRID_COLUMNS[salt_column]})"
            },
        )
        replicated = with_columns(
            salted,
            **{
                other_salt_column: f"explode(sequence(0L, {_SALT_GRID_COLUMNS[other_salt_column]} - 1))"
            },
        )
        return replicated.drop(*_SALT_GRID_COLUMNS.values(), "grid_pairs").repartition(
            num_partitions, *keys, *_SALT_GRID_COLUMNS
        )

    small_side_aggs = [
        side_agg._replace(rows=side_agg.rows.join(salt_grids, keys, "anti"))
        for side_agg in notes
    ]
    small = join_unsalted(
        left.join(salt_grids, keys, "anti"),
        right.join(salt_grids, keys, "anti"),
        small_side_aggs,
    )
    for side_agg in notes:
        skewed_groups = (
            side_agg.rows.filter(skewed_key_filter)
            .join(salt_grids, keys, "semi")
            .groupBy(*side_agg.keys)
        )
        left = join_summary(
            left,
            skewed_groups.agg(*agg_each(side_agg.aggregate, side_agg.column)),
            side_agg.keys,
            "left",
        )
    large = salt_and_replicate(left, "left_salt", "right_salt").join(
        salt_and_replicate(right, "right_salt", "left_salt"),
        [*keys, *_SALT_GRID_COLUMNS],
    )
    return Groups(
        keys,
        small,
        large.drop(*_SALT_GRID_COLUMNS),
        salt_grids.selectExpr("sum(grid_pairs)").first()[0] * expansion_factor,
    )


def max_pairs_per_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> float:
    """Return the maximum number of pairs that any one join key produces."""
    return (
        _count_rows_per_key(left, right, keys)
        .selectExpr("coalesce(max(left_rows * right_rows), 0)")
        .first()[0]
    )


def _repartition_with_aggregate(
    notes: Sequence[SideAggregate],
    rows: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Repartition small groups by `keys`, adding the side aggregates with a union and windows to share one shuffle."""
    combined = union_all(
        [with_columns(rows, is_own="true"), *(side_agg.rows for side_agg in notes)]
    ).repartition(num_partitions, *keys)
    for side_agg in notes:
        window_expr = f"{side_agg.aggregate}({side_agg.column}) OVER (PARTITION BY {', '.join(side_agg.keys)})"
        combined = with_columns(combined, **{side_agg.column: window_expr})
    return combined.filter("is_own").drop("is_own")


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    tagged_keys = (
        left.selectExpr(*keys, "true AS is_left")
        .union(right.selectExpr(*keys, "false"))
        .dropna(subset=keys)
    )
    counts = named_columns(
        left_rows="double(count_if(is_left))",
        right_rows="double(count_if(NOT is_left))",
    )
    return tagged_keys.groupBy(*keys).agg(*counts)


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: list[str], limit: int
) -> DataFrame:
    """Compute the number of salt buckets per side for each key with more than `limit` pairs.

    The grid dimensions are proportional to the key's row counts on each side, which minimizes replication.
    """
    key_counts = _count_rows_per_key(left, right, keys)
    num_cells = f"ceil(left_rows * right_rows / {max(1, limit // _CELLS_PER_TASK)})"
    left_parts = f"least({num_cells}, ceil(sqrt({num_cells} * left_rows / right_rows)))"
    return key_counts.filter(f"left_rows * right_rows > {limit}").selectExpr(
        *keys,
        f"{left_parts} AS left_parts",
        f"ceil({num_cells} / {left_parts}) AS right_parts",
        "left_rows * right_rows AS grid_pairs",
    )
