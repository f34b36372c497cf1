"""Running aggregates, row numbers, as-of lookups and medians over groups of any size.

A window function processes a whole group in one task, so these operators use one directly only for
small groups. Large groups are sorted into blocks, and each block is scanned independently and then
merged with the aggregate of the preceding blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns
from lotflow.operators.groups import Groups, in_blocks
from lotflow.operators.joins import join_null_safe
from lotflow.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates for aggregating `value` over the rows preceding the current row.

    `scan` aggregates over a window, `summary` aggregates a whole block, and `merge` combines the
    result for the preceding blocks with the running result in the current block.
    """

    value: str
    scan: str
    summary: str
    merge: str


def sum_before(value: str) -> RunningAggregate:
    """Build a running sum over preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        value, "coalesce(sum({value}) {over}, 0)", "sum({value})", "{earlier} + {own}"
    )


def min_before(value: str) -> RunningAggregate:
    """Build a running minimum over preceding rows, ignoring nulls."""
    return RunningAggregate(
        value, "min({value}) {over}", "min({value})", "least({earlier}, {own})"
    )


def max_before(value: str) -> RunningAggregate:
    """Build a running maximum over preceding rows, ignoring nulls."""
    return RunningAggregate(
        value, "max({value}) {over}", "max({value})", "greatest({earlier}, {own})"
    )


def last_before(value: str) -> RunningAggregate:
    """Build an aggregate for the last non-null value in preceding rows, for use in as-of joins."""
    last_non_null_template = "max_by({value}, IF(({value}) IS NULL, NULL, turn))"
    return RunningAggregate(
        value,
        "last({value}, true) {over}",
        last_non_null_template,
        "coalesce({own}, {earlier})",
    )


def scan(
    groups: Groups, order: Sequence[str], **aggregates: RunningAggregate
) -> Groups:
    """Add running aggregates within each group, sorted by `order`."""
    return groups.map(
        lambda small_df: _prefix_scan_with_windows(
            small_df, groups.keys, order, aggregates
        ),
        lambda large_df: _prefix_scan_in_blocks(
            large_df, groups.keys, order, aggregates
        ),
    )


def with_running_aggregates(
    df: DataFrame, order: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over a whole table without shuffling it to a single partition."""
    return _prefix_scan_in_blocks(df, [], order, aggregates)


def with_group_row_number(groups: Groups, order: Sequence[str], name: str) -> Groups:
    """Add consecutive, 1-based row numbers within each group."""
    keys = groups.keys
    return groups.map(
        lambda small_df: with_columns(
            small_df,
            **{name: f"bigint(row_number() OVER ({_window_spec_sql(keys, order)}))"},
        ),
        lambda large_df: with_row_number_from_blocks(
            in_blocks(large_df, [*keys, *order]), keys, name
        ).drop("turn", "block"),
    )


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add 1-based row numbers over a whole table without shuffling it to a single partition."""
    return with_row_number_from_blocks(in_blocks(df, order), [], name).drop(
        "turn", "block"
    )


def with_row_number_from_blocks(
    blocks: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Number the rows sorted by `in_blocks` by adding an offset per group and block to `turn`."""
    block_sizes = blocks.groupBy(*keys, "block").agg(
        *named_columns(size="count(*)", last_turn="max(turn)")
    )
    offsets = block_sizes.selectExpr(
        *keys,
        "block",
        f"sum(size) OVER ({_window_spec_sql(keys, ['block'])}) - last_turn AS {name}",
    )
    return with_columns(
        join_null_safe(blocks, materialize(offsets), [*keys, "block"]),
        **{name: f"{name} + turn"},
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the `median` and `value_count` of a column's non-null values for each group.

    Values are pre-aggregated into counts before the shuffle, and no task holds all values of a large group.
    """
    counts = materialize(
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(*named_columns(copies="count(*)"))
    )
    cumulative_counts = scan(
        Groups.of(counts, keys), [value], below=sum_before("copies")
    ).rows()
    totals = materialize(
        counts.groupBy(*keys).agg(*named_columns(value_count="sum(copies)"))
    )
    middle_values = join_null_safe(
        cumulative_counts,
        totals,
        keys,
        also="value_count BETWEEN 2 * below AND 2 * (below + copies)",
    )
    return middle_values.groupBy(*keys, "value_count").agg(
        *named_columns(median=f"avg({value})")
    )


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    order_clause = "ORDER BY " + ", ".join(f"{key} NULLS LAST" for key in order)
    return f"PARTITION BY {', '.join(keys)} {order_clause}" if keys else order_clause


def _prefix_scan_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    over_clause = f"OVER ({_window_spec_sql(keys, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    columns = {
        name: aggregate.scan.format(value=aggregate.value, over=over_clause)
        for name, aggregate in aggregates.items()
    }
    return with_columns(df, **columns)


def _prefix_scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Run a two-level prefix scan. The only window that spans a group runs over one summary row per block."""
    blocks = in_blocks(df, [*keys, *order])
    block_keys = [*keys, "block"]
    block_aggregates = {
        f"earlier_{name}": aggregate for name, aggregate in aggregates.items()
    }
    summaries = blocks.groupBy(*block_keys).agg(
        *named_columns(
            **{
                name: aggregate.summary.format(value=aggregate.value)
                for name, aggregate in block_aggregates.items()
            }
        )
    )
    prefix_aggregates = {
        name: replace(aggregate, value=name)
        for name, aggregate in block_aggregates.items()
    }
    block_prefixes = materialize(
        _prefix_scan_with_windows(summaries, keys, ["block"], prefix_aggregates)
    )
    joined = join_null_safe(
        _prefix_scan_with_windows(blocks, block_keys, ["turn"], aggregates),
        block_prefixes,
        block_keys,
    )
    merge_exprs = {
        name: aggregate.merge.format(earlier=f"earlier_{name}", own=name)
        for name, aggregate in aggregates.items()
    }
    return with_columns(joined, **merge_exprs).drop(*block_aggregates, "turn", "block")
