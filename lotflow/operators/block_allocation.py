"""Exact greedy allocation of groups that are too large for one task.

Rows are globally sorted and range-partitioned into blocks. A block can be allocated independently once
the closing balances of the preceding blocks are known, so a window of blocks is allocated speculatively,
in parallel, from estimated opening balances. All blocks before the first one whose opening balances differ
from its predecessors' closing balances have converged: they are bit-identical to the sequential result. Only
their closing balances are carried forward, and the window advances with corrected estimates.

At least one more block of every group converges in each pass, so the loop always terminates. A block is
initially assumed to draw nothing, which is correct once demand is met. The window triples while estimates
hold and shrinks when they fail, so a block is processed at most four times on average. A pass writes only
the blocks it processed, so the rows written grow linearly with the block count. Only ledgers that span
multiple blocks are tracked, and each pass is materialized, so losing an executor reruns only its tasks.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.kernels import blocks as kernel
from lotflow.kernels.batches import solve_groups
from lotflow.kernels.ledgers import ELIGIBLE, PRECEDENCE, RANK, Ledger, RowFilter, Rules
from lotflow.operators.capacities import resolve_capacities
from lotflow.operators.groups import repartition_blocks, in_blocks, map_in_arrow_packed
from lotflow.operators.joins import join_null_safe, join_summary
from lotflow.operators.scans import with_row_number_from_blocks
from lotflow.schema import to_ddl
from lotflow.session import (
    max_group_rows,
    run_concurrently,
    get_sized_session,
    task_count,
)
from lotflow.sources.scratch import materialize, union_materialized, delete_materialized

logger = logging.getLogger(__name__)

# Reallocating rows is much cheaper than sorting and reading them, so scenarios are batched per task.
SCENARIOS_PER_TASK = 16

# The processing budget starts at one run per block and grows by this many runs for each converged block.
_BLOCKS_PROCESSED_PER_CONVERGED = 3

# Range boundaries are sampled, so leave headroom: a range that overflows its block creates a nearly empty second one.
_BLOCK_FILL_RATIO = 0.8

# Results are broadcast in the join back to the input rows only if they fit in this fraction of one block.
_BROADCAST_FILL_RATIO = 0.25

# A visit is a ledger's occurrence in one block, and `place` is that block's index within its group. Scenarios allocate the
# same blocks with different capacities, and `share` identifies the batch of a block's scenarios that one task processes.
_VISIT_SCHEMA = dict.fromkeys(
    ["scenario", "share", "kind", "ledger_id", "block", "slot", "place", "next_place"],
    "bigint",
)
_BALANCE_SCHEMA = dict.fromkeys(
    ["capacity", "opening", "next_opening", "closing", "drawn"], "double"
)
_ALLOCATED_VISIT_SCHEMA = _VISIT_SCHEMA | {"served_in": "int"} | _BALANCE_SCHEMA
_BASELINE_SCENARIO = "-1L"

_SHARED_LEDGER = Ledger("shared", ["kind", "ledger_id"], "stated", "opening")

# A ledger has at most one visit per block, which bounds the partition size of this window.
_LEDGER_WINDOW = "PARTITION BY scenario, kind, ledger_id ORDER BY place"

# A pass processes every visit whose closing balance may differ from the next opening, so its output contains the first mismatch.
_FIRST_MISMATCH_EXPR = "min(IF(closing <> next_opening, next_place, NULL))"


def allocate_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    rules: Rules,
    columns: Sequence[str],
    keep: RowFilter | None,
    size: float = math.inf,
) -> DataFrame:
    """Allocate the roughly `size` rows returned by `prepare_allocation_input`; see `allocate` for the output."""
    if RANK in columns and rules.precedence:
        by_priority = _sort_into_blocks(
            rows, keys, replace(rules, precedence=None), size
        ).drop(RANK)
        rows = with_row_number_from_blocks(by_priority, keys, RANK).drop(
            "turn", "block"
        )
        rules = replace(rules, order=[RANK])
    ranked = _sort_into_blocks(rows, keys, rules, size)
    packed_blocks, stated_capacities = _pack_blocks(ranked, keys, rules)
    converged_visits = _allocate_until_converged(
        packed_blocks,
        with_columns(
            _find_shared_ledger_visits(stated_capacities, keys, rules),
            scenario=_BASELINE_SCENARIO,
            share="0L",
        ),
        rules,
    )

    result_columns = [name for name in columns if name not in (*ranked.columns, RANK)]
    allocations = _apply_per_block(
        with_columns(packed_blocks, share="0L"),
        with_columns(
            converged_visits, spare=f"first(closing) OVER ({_LEDGER_WINDOW} DESC)"
        ),
        partial(kernel.finish, rules, result_columns, keep),
        to_ddl({"standing": "bigint"} | dict.fromkeys(result_columns, "double")),
    )
    if RANK in columns and not rules.precedence:
        ranked = with_row_number_from_blocks(ranked.drop(RANK), keys, RANK)
    # Choose the join by row count: both sides compress so well that Spark's file size estimate would broadcast millions of rows.
    materialized = materialize(allocations)
    join_strategy = (
        "merge"
        if materialized.count()
        > max_group_rows(rows.sparkSession) * _BROADCAST_FILL_RATIO
        else "broadcast"
    )
    return (
        with_columns(ranked, standing="turn")
        .join(materialized.hint(join_strategy), "standing")
        .selectExpr(*columns)
    )


def replay_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    rules: Rules,
    excluded_ledger: Ledger,
    size: float = math.inf,
) -> DataFrame:
    """Reallocate prepared rows once per ledger of a type, with that ledger's capacity zeroed; see `replay_leave_one_out`.

    The rows are sorted and packed once. Only the visits are replicated per scenario, and each task
    processes one block for a batch of scenarios.
    """
    keys = list(keys)
    kind_filter = f"kind = {rules.ledgers.index(excluded_ledger)}"
    packed_blocks, stated_capacities = _pack_blocks(
        _sort_into_blocks(rows, keys, rules, size), keys, rules
    )
    visits = materialize(
        _find_shared_ledger_visits(stated_capacities, keys, rules, also=kind_filter)
    )
    outages = (
        visits.filter(kind_filter)
        .selectExpr(*excluded_ledger.keys, "ledger_id AS scenario")
        .distinct()
    )
    scenarios = (
        union_all([outages, with_columns(outages, scenario=_BASELINE_SCENARIO)])
        .selectExpr(*keys, "scenario")
        .distinct()
    )
    batch_id_expr = f"(row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY scenario) - 1) div {SCENARIOS_PER_TASK}"
    replicated_visits = join_summary(
        visits, with_columns(scenarios, share=batch_id_expr), keys
    )
    scenario_visits = with_columns(
        replicated_visits,
        capacity=f"IF({kind_filter} AND ledger_id = scenario, 0D, capacity)",
    )
    converged_visits = _allocate_until_converged(
        packed_blocks, scenario_visits, rules
    ).filter(kind_filter)

    baseline_draws = (
        converged_visits.filter(f"scenario = {_BASELINE_SCENARIO}")
        .groupBy(*named_columns(scenario="ledger_id"))
        .agg(*named_columns(drawn="sum(drawn)"))
    )
    scenario_totals = converged_visits.groupBy("scenario").agg(
        *named_columns(total_without="sum(drawn)")
    )
    replays = outages.join(baseline_draws, "scenario").join(scenario_totals, "scenario")
    baseline_total_expr = (
        f"sum(drawn) OVER (PARTITION BY {', '.join(keys)}) AS total_with"
    )
    return replays.selectExpr(
        *excluded_ledger.keys, "drawn", baseline_total_expr, "total_without"
    ).filter("drawn > 0")


def _sort_into_blocks(
    rows: DataFrame, keys: Sequence[str], rules: Rules, size: float
) -> DataFrame:
    """Sort rows into blocks in allocation order. Each block can cost a pass, so the block count scales with `size`, not the job."""
    sort_keys = [PRECEDENCE, *rules.order] if rules.precedence else rules.order
    return in_blocks(
        rows,
        [*keys, *sort_keys],
        get_sized_session(rows.sparkSession, size / _BLOCK_FILL_RATIO),
    )


def _pack_blocks(
    ranked: DataFrame, keys: Sequence[str], rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the packed blocks in allocation order and the ledger capacities stated in each block.

    A row's `standing` is its `turn` in `ranked`. When `rules.precedence` is set, this differs from the priority
    order, so each stated capacity also includes its row's sort keys as `priority`. Packing needs no shuffle:
    if the scan splits a stored block across tasks, each split becomes a separate block.
    """
    dtypes = dict(ranked.dtypes)
    ledger_key_types = {
        key: dtypes[key] for ledger in rules.ledgers for key in (*keys, *ledger.keys)
    }
    value_columns = dict.fromkeys(
        name
        for ledger in rules.ledgers
        for name in (ledger.stated, ledger.opening_column)
    )
    sort_columns = (
        [key.removesuffix(" desc") for key in rules.order] if rules.precedence else []
    )
    required_columns = dict.fromkeys(
        [
            "block",
            "turn",
            "standing",
            ELIGIBLE,
            *ledger_key_types,
            *value_columns,
            *sort_columns,
        ]
    )
    blocks = with_columns(ranked, standing="turn")

    schema = (
        kernel.PACKED_BLOCK_COLUMNS | kernel.STATED_CAPACITY_COLUMNS | ledger_key_types
    )
    if rules.precedence:
        schema["priority"] = ranked.select(*sort_columns).schema.simpleString()
    pack_partition = partial(
        solve_groups, partial(kernel.pack, rules, list(schema)), ["block"]
    )
    blocks_and_capacities = materialize(
        map_in_arrow_packed(
            blocks.selectExpr(*required_columns), pack_partition, to_ddl(schema)
        )
    )
    return (
        blocks_and_capacities.filter("kind IS NULL").selectExpr(
            *kernel.PACKED_BLOCK_COLUMNS
        ),
        blocks_and_capacities.filter("kind IS NOT NULL").selectExpr(
            "block",
            *(name for name in schema if name not in kernel.PACKED_BLOCK_COLUMNS),
        ),
    )


def _find_shared_ledger_visits(
    stated_capacities: DataFrame, keys: Sequence[str], rules: Rules, also: str = "false"
) -> DataFrame:
    """Return the visits and capacities of ledgers that span multiple blocks or match the SQL predicate `also`."""
    ledger_keys = [
        "kind",
        *stated_capacities.drop(
            "block", "priority", *kernel.STATED_CAPACITY_COLUMNS
        ).columns,
    ]
    ledgers = stated_capacities.groupBy(*ledger_keys).agg(
        *named_columns(
            ledger_id="min(standing)",
            is_shared="min(block) < max(block)",
            is_agreed="count(stated) = count(*) AND min(stated) = max(stated)",
        )
    )
    block_index_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY block) - 1L"
    )
    shared_capacities, block_indices = run_concurrently(
        stated_capacities.sparkSession,
        lambda: materialize(
            join_null_safe(
                stated_capacities, ledgers.filter(f"is_shared OR {also}"), ledger_keys
            )
        ),
        lambda: materialize(
            with_columns(
                stated_capacities.selectExpr(*keys, "block").distinct(),
                place=block_index_expr,
            )
        ),
    )
    visits = shared_capacities.selectExpr(
        *ledger_keys, "ledger_id", "block", "slot"
    ).distinct()
    indexed_visits = join_null_safe(visits, block_indices, [*keys, "block"])
    if rules.precedence:
        # Priority order is only needed to resolve conflicting capacities, so sort only those rows.
        conflicts = in_blocks(
            shared_capacities.filter("NOT is_agreed"),
            [f"priority.{key}" for key in rules.order],
        )
        shared_capacities = union_all(
            [
                shared_capacities.filter("is_agreed"),
                with_columns(conflicts, standing="turn"),
            ]
        )
    return indexed_visits.join(
        resolve_capacities(shared_capacities, _SHARED_LEDGER, rank="standing"),
        _SHARED_LEDGER.keys,
    )


def _allocate_until_converged(
    packed_blocks: DataFrame, visits: DataFrame, rules: Rules
) -> DataFrame:
    """Allocate blocks until every visit's opening balance matches the previous closing balance, and return the final visits."""
    initial_state = dict.fromkeys(_BALANCE_SCHEMA, "capacity") | {
        "served_in": "0",
        "drawn": "0D",
    }
    linked_visits = with_columns(
        visits, next_place=f"lead(place) OVER ({_LEDGER_WINDOW})", **initial_state
    )
    # Sort by block index so that each pass can skip the data pages outside its window.
    initial_visits = materialize(
        linked_visits.selectExpr(*_ALLOCATED_VISIT_SCHEMA).sortWithinPartitions("place")
    )
    last_batch_ids = initial_visits.groupBy("block", "place").agg(
        *named_columns(last_share="max(share)")
    )
    block_queue, num_blocks = run_concurrently(
        packed_blocks.sparkSession,
        lambda: materialize(
            packed_blocks.drop("standings").join(last_batch_ids, "block")
        ),
        lambda: initial_visits.selectExpr("coalesce(max(place) + 1, 0)").first()[0],
    )

    # `active_passes` pairs each pass that is still needed with the last block index it carries a balance to.
    passes, active_passes, budget = [], [], num_blocks
    start = 0
    stop = min(num_blocks, task_count(packed_blocks.sparkSession))
    while start < num_blocks:
        blocks = block_queue.filter(f"place BETWEEN {start} AND {stop - 1}")
        passes.append(
            _allocate_stale_blocks(
                blocks,
                _build_visit_window(initial_visits, active_passes, start, stop),
                rules,
                len(passes) + 1,
            )
        )
        first_mismatch, max_next_index = (
            passes[-1].selectExpr(_FIRST_MISMATCH_EXPR, "max(next_place)").first()
        )
        frontier, last_affected_index = first_mismatch or stop, max(
            max_next_index or 0, stop - 1
        )
        active_passes = [
            (pass_df, last_index)
            for pass_df, last_index in [
                *active_passes,
                (passes[-1], last_affected_index),
            ]
            if last_index >= frontier
        ]

        added_budget = _BLOCKS_PROCESSED_PER_CONVERGED * (frontier - start)
        budget += added_budget - (stop - start)
        window_size = min(
            max(added_budget, stop - frontier), budget, num_blocks - frontier
        )
        logger.info(
            "serving %d blocks again; %d of %d are settled",
            min(window_size, stop - frontier),
            frontier,
            num_blocks,
        )
        start, stop = frontier, frontier + window_size
    if not passes:
        return initial_visits
    delete_materialized(initial_visits, block_queue)
    return _get_latest_visits(union_materialized(passes))


def _build_visit_window(
    initial_visits: DataFrame,
    active_passes: Sequence[tuple[DataFrame, int]],
    start: int,
    stop: int,
) -> DataFrame:
    """Return the visits with `place` in [`start`, `stop`), adding an estimated opening balance (`guess`) and `is_stale`.

    Converged visits are read only if they carry a balance into the window. The estimate is exact up to
    a ledger's first incorrect opening balance. After that, blocks are assumed to draw the same quantity as
    in their previous run, with the balance floored at zero. A visit is stale unless it was allocated from its
    `guess` and its closing balance matches `next_guess`, the estimate for its successor in the window.
    """
    in_window = f"BETWEEN {start} AND {stop - 1}"
    visits = initial_visits.filter(f"place {in_window}")
    if active_passes:
        allocated_visits = union_materialized(
            [pass_df for pass_df, _ in active_passes]
        ).filter(f"place {in_window} OR next_place {in_window}")
        visits = _get_latest_visits(visits.union(allocated_visits))
    over_preceding = (
        f"OVER ({_LEDGER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    last_change_expr = f"last(nullif(closing, opening), true) {over_preceding}"
    visits = with_columns(
        visits,
        handed_over=f"coalesce({last_change_expr}, first(opening) {over_preceding}, opening)",
    )
    drift_expr = f"sum(IF(opening NOT IN (closing, handed_over), handed_over - opening, NULL)) {over_preceding}"
    visits = with_columns(
        visits, expected=f"nanvl(handed_over + {drift_expr}, handed_over)"
    )
    estimate_expr = f"coalesce(expected - least(0D, min(expected) OVER ({_LEDGER_WINDOW})), handed_over)"
    estimated_visits = visits.selectExpr(
        *_ALLOCATED_VISIT_SCHEMA, f"{estimate_expr} AS guess"
    ).filter(f"place {in_window}")
    linked_visits = with_columns(
        estimated_visits, next_guess=f"lead(guess) OVER ({_LEDGER_WINDOW})"
    )
    return with_columns(
        linked_visits,
        is_stale="served_in = 0 OR guess <> opening OR (next_guess <> closing) IS TRUE",
    )


def _get_latest_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate visits, keeping the record from the latest pass for each."""
    is_superseded = f"lead(place) OVER ({_LEDGER_WINDOW}, served_in) <=> place"
    return (
        with_columns(visits, is_superseded=is_superseded)
        .filter("NOT is_superseded")
        .drop("is_superseded")
    )


def _allocate_stale_blocks(
    blocks: DataFrame, window_visits: DataFrame, rules: Rules, number: int
) -> DataFrame:
    """Allocate a window's stale blocks from their estimated opening balances and materialize their visits as pass `number`."""
    block_batches = blocks.selectExpr(
        "* EXCEPT (place, last_share)", "explode(sequence(0L, last_share)) AS share"
    )
    opening_exprs = ["guess AS opening", "next_guess AS next_opening"]
    visits = window_visits.selectExpr(
        *_VISIT_SCHEMA, f"{number} AS served_in", "capacity", *opening_exprs, "is_stale"
    )
    return materialize(
        _apply_per_block(
            block_batches,
            visits,
            partial(kernel.close, rules),
            to_ddl(_ALLOCATED_VISIT_SCHEMA),
        )
    )


def _apply_per_block(
    packed_blocks: DataFrame,
    visits: DataFrame,
    block_kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each packed block and its visits, once per scenario batch."""
    process_partition = partial(
        solve_groups, partial(kernel.with_visits, block_kernel), ["block", "share"]
    )
    return repartition_blocks(union_all([visits, packed_blocks])).mapInArrow(
        process_partition, schema
    )
