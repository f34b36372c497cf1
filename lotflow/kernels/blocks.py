"""Block-level allocation for groups that are too large for a single task.

A block is a run of rows with consecutive `turn` values, and its ID is the first of them. It is packed
once into a row of compact arrays, so rerunning it with different opening balances transfers only a few
bytes per candidate. A *visit* is a (ledger, block) pair; `slot` is the ledger's index within the block.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotflow.kernels.batches import group_slices, argsort_rows
from lotflow.kernels.ledgers import (
    ELIGIBLE,
    RowFilter,
    Rules,
    find_distinct_capacity_rows,
    assign_ledger_slots,
    opening_balances,
    expand_to_rows,
    allocate_greedily,
    allocate_rows,
)

PACKED_BLOCK_COLUMNS = {
    "block": "bigint",
    "slots": "binary",
    "eligible": "binary",
    "capacities": "binary",
    "standings": "binary",
}
STATED_CAPACITY_COLUMNS = {
    "kind": "bigint",
    "slot": "bigint",
    "stated": "double",
    "opening": "double",
    "standing": "bigint",
}


def pack(rules: Rules, columns: Sequence[str], rows: pa.Table) -> pa.Table:
    """Pack each run of consecutive `turn` values into a block.

    Each block produces one `PACKED_BLOCK_COLUMNS` row, plus one `STATED_CAPACITY_COLUMNS` row per
    distinct (ledger, stated capacity) pair.
    """
    is_boundary = (np.diff(rows["turn"].to_numpy()) != 1) | (
        np.diff(rows["block"].to_numpy()) != 0
    )
    runs = (
        rows[start:end]
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(rows)])
    )
    parts = [part for run in runs for part in _pack_block(rules, run)]
    return pa.concat_tables(parts, promote_options="default").select(columns)


def _pack_block(rules: Rules, rows: pa.Table) -> list[pa.Table]:
    block_id = rows["turn"][0].as_py()
    slots = assign_ledger_slots(rows, rules.ledgers)
    standings = rows["standing"].to_numpy()
    ranked = rows
    ranked_slots = slots
    extra_columns = []
    if rules.precedence:
        priority_order = argsort_rows(rows, rules.order)
        ranked = rows.take(priority_order)
        ranked_slots = slots[:, priority_order]
        extra_columns = ["priority"]
        sort_columns = ranked.select([key.removesuffix(" desc") for key in rules.order])
        ranked = ranked.append_column("priority", sort_columns.to_struct_array())
    capacities = opening_balances(ranked, rules.ledgers, ranked_slots)
    arrays = [slots.astype(np.int32), rows[ELIGIBLE].to_numpy(), capacities, standings]
    parts = [
        pa.table(
            [[block_id], *([array.tobytes()] for array in arrays)],
            names=list(PACKED_BLOCK_COLUMNS),
        )
    ]
    for kind, (ledger, ledger_slots) in enumerate(zip(rules.ledgers, ranked_slots)):
        distinct_indices = find_distinct_capacity_rows(ranked, ledger, ledger_slots)
        capacity_rows = ranked.select(
            [
                ledger.stated,
                ledger.opening_column,
                "standing",
                *ledger.keys,
                *extra_columns,
            ]
        ).take(distinct_indices)
        id_arrays = [
            np.full(len(distinct_indices), block_id),
            np.full(len(distinct_indices), kind),
            ledger_slots[distinct_indices],
        ]
        parts.append(
            pa.table(
                [*id_arrays, *capacity_rows.columns],
                names=["block", *STATED_CAPACITY_COLUMNS, *ledger.keys, *extra_columns],
            )
        )
    return parts


def with_visits(
    solve: Callable[[pa.Table, pa.Table], pa.Table], rows: pa.Table
) -> pa.Table:
    """Split each (`block`, `share`) group into its packed block and visits, and call `solve(packed, visits)`."""
    results = []
    for block in (
        rows[group_slice] for group_slice in group_slices(rows, ["block", "share"])
    ):
        visits = block.select(
            [
                name
                for name in block.column_names
                if name == "block" or name not in PACKED_BLOCK_COLUMNS
            ]
        )
        results.append(
            solve(
                block.filter(block["slots"].is_valid()),
                visits.filter(block["slots"].is_null()),
            )
        )
    return pa.concat_tables(results)


def _unpack_block(
    rules: Rules, packed: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slots = np.frombuffer(packed["slots"][0].as_py(), np.int32).reshape(
        len(rules.ledgers), -1
    )
    eligible_indices = np.flatnonzero(
        np.frombuffer(packed["eligible"][0].as_py(), np.bool_)
    )
    return slots, eligible_indices, np.frombuffer(packed["capacities"][0].as_py())


def _merge_shared_balances(
    balances: np.ndarray, visits: pa.Table, column: str
) -> np.ndarray:
    """Return a copy of the block's balances with shared ledgers overridden by `visits[column]`."""
    merged = balances.copy()
    merged[visits["slot"].to_numpy()] = visits[column].to_numpy()
    return merged


def close(rules: Rules, packed: pa.Table, visits: pa.Table) -> pa.Table:
    """Allocate a block from each stale scenario's `opening` balances; return those visits with `closing` and `drawn`."""
    slots, eligible_indices, capacities = _unpack_block(rules, packed)
    stale_scenarios = visits["scenario"].filter(visits["is_stale"])
    visits = visits.filter(pc.is_in(visits["scenario"], stale_scenarios)).drop_columns(
        "is_stale"
    )
    slots = slots.take(eligible_indices, axis=1).astype(np.intp)
    scenarios = visits["scenario"].to_numpy()
    closing = np.empty(len(visits))
    drawn = np.empty(len(visits))
    for scenario in np.unique(scenarios):
        scenario_visits = visits.filter(scenarios == scenario)
        amounts, balances = allocate_greedily(
            slots,
            _merge_shared_balances(capacities, scenario_visits, "opening"),
            rules.minimum,
        )
        move_indices = np.flatnonzero(amounts)
        shared_slots = scenario_visits["slot"].to_numpy()
        drawn_by_slot = np.bincount(
            slots[:, move_indices].ravel(),
            np.tile(amounts[move_indices], len(slots)),
            minlength=len(balances),
        )
        closing[scenarios == scenario], drawn[scenarios == scenario] = (
            balances[shared_slots],
            drawn_by_slot[shared_slots],
        )
    return visits.append_column("closing", pa.array(closing)).append_column(
        "drawn", pa.array(drawn)
    )


def finish(
    rules: Rules,
    columns: Sequence[str],
    keep: RowFilter | None,
    packed: pa.Table,
    visits: pa.Table,
) -> pa.Table:
    """Allocate a block from its final opening balances, and return `columns` keyed by each row's `standing`."""
    slots, eligible_indices, capacities = _unpack_block(rules, packed)
    results, closing = allocate_rows(
        slots,
        eligible_indices,
        _merge_shared_balances(capacities, visits, "opening"),
        rules,
        columns,
    )
    results |= expand_to_rows(
        _merge_shared_balances(capacities, visits, "capacity"), "capacity", slots, rules
    )
    results |= expand_to_rows(
        _merge_shared_balances(closing, visits, "spare"), "spare", slots, rules
    )
    standings = np.frombuffer(packed["standings"][0].as_py(), np.int64)
    allocated = pa.table(
        {"standing": standings} | {name: results[name] for name in columns}
    )
    return allocated.filter(keep(results)) if keep else allocated
