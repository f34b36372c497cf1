"""Greedy allocation: each row, in order, is allocated the minimum remaining balance of its ledgers.

Each quantity depends on earlier allocations, so a window function cannot compute it. Groups share no
ledgers, however, and run in parallel: Spark co-locates each group, and a small kernel sorts and allocates
its rows. Groups that are too large for one task are handled by `block_allocation`.
"""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lotflow.kernels.batches import sort_groups
from lotflow.kernels.ledgers import (
    ELIGIBLE,
    PRECEDENCE,
    RANK,
    RowFilter,
    Rules,
    allocate_groups,
    is_move,
)
from lotflow.kernels.outages import replay_groups
from lotflow.operators.block_allocation import allocate_in_blocks, replay_in_blocks
from lotflow.operators.groups import Groups, map_groups
from lotflow.schema import to_ddl


def allocate(
    groups: Groups,
    rules: Rules,
    columns: Sequence[str],
    moves_only: bool = False,
    keep: RowFilter | None = None,
) -> DataFrame:
    """Allocate every group according to `rules` and return `columns` for each row.

    In addition to input columns, `columns` may include these result columns:

    * `optimized_move_qty`: the allocated quantity, which is negative if one of the row's balances was;
    * `priority_rank`: the row's 1-based rank in the group's priority order;
    * `<ledger>_capacity`, `<ledger>_left` and `<ledger>_spare`: that ledger's initial balance,
      its balance just before the row is processed, and its final balance.

    With `moves_only`, only rows that were allocated units are returned. Otherwise `keep` is an optional
    row filter. Filtering happens inside the task that allocates the rows.
    """
    passthrough_columns, keep = [*groups.keys, *columns], (
        is_move if moves_only else keep
    )

    def allocate_small_groups(df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes) | {RANK: "bigint"}
        schema = to_ddl({name: dtypes.get(name, "double") for name in columns})
        kernel = partial(allocate_groups, rules, groups.keys, columns, keep)
        return _apply_in_priority_order(
            df, groups.keys, rules, kernel, schema, passthrough_columns
        )

    prepared = groups.map(
        lambda df: prepare_allocation_input(df, rules, passthrough_columns)
    )
    return prepared.map(
        allocate_small_groups,
        lambda df: allocate_in_blocks(
            df, groups.keys, rules, columns, keep, groups.large_rows
        ),
    ).rows()


def replay_leave_one_out(groups: Groups, rules: Rules, ledger_name: str) -> DataFrame:
    """Rerun each group's allocation once per ledger of type `ledger_name`, with that ledger's capacity set to zero.

    Returns one row per such ledger that is drawn on: its keys, the quantity `drawn`, and the group's
    `total_with` and `total_without` it. Input rows are not duplicated. Capacities must be non-negative.
    """
    (excluded_ledger,) = (
        ledger for ledger in rules.ledgers if ledger.name == ledger_name
    )

    def replay_small_groups(df: DataFrame) -> DataFrame:
        schema = df.selectExpr(
            *excluded_ledger.keys,
            "0D AS drawn",
            "0D AS total_with",
            "0D AS total_without",
        ).schema
        kernel = partial(replay_groups, rules, groups.keys, excluded_ledger)
        return _apply_in_priority_order(
            df, groups.keys, rules, kernel, schema, groups.keys
        )

    prepared = groups.map(lambda df: prepare_allocation_input(df, rules, groups.keys))
    return prepared.map(
        replay_small_groups,
        lambda df: replay_in_blocks(
            df, groups.keys, rules, excluded_ledger, groups.large_rows
        ),
    ).rows()


def prepare_allocation_input(
    df: DataFrame, rules: Rules, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the rule expressions and select only the required columns and `passthrough_columns`.

    Spark can't prune columns through a Python function, so it is done here.
    """
    required_columns = _kernel_columns(rules, passthrough_columns) | _sort_only_columns(
        rules, passthrough_columns
    )
    return df.selectExpr(
        *(name for name in df.columns if name in required_columns),
        *(
            f"double({ledger.opening}) AS {ledger.opening_column}"
            for ledger in rules.ledgers
        ),
        f"({rules.eligible}) IS TRUE AS {ELIGIBLE}",
        *([f"double({rules.precedence}) AS {PRECEDENCE}"] if rules.precedence else []),
    )


def _apply_in_priority_order(
    df: DataFrame,
    keys: Sequence[str],
    rules: Rules,
    kernel: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Apply a kernel to small groups, each sorted in priority order.

    A sort-merge join leaves the rows sorted by `keys`. Sorting each group within its batch lets
    the rows stream, whereas sorting the whole partition would buffer and spill all its candidate pairs.
    """
    sort_only_columns = sorted(_sort_only_columns(rules, passthrough_columns))
    sort_batch = partial(
        sort_groups, keys=keys, order=rules.order, unread=sort_only_columns
    )
    return map_groups(
        df, keys, lambda batch: kernel(sort_batch(batch)), schema, bundled=True
    )


def _kernel_columns(rules: Rules, passthrough_columns: Sequence[str]) -> set[str]:
    return {
        *passthrough_columns,
        *(name for ledger in rules.ledgers for name in (*ledger.keys, ledger.stated)),
    }


def _sort_only_columns(rules: Rules, passthrough_columns: Sequence[str]) -> set[str]:
    return {key.removesuffix(" desc") for key in rules.order} - _kernel_columns(
        rules, passthrough_columns
    )
