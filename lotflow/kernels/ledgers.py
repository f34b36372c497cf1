"""Sequential greedy allocation under capacity constraints.

Every row draws on one ledger of each kind, for example its lot, its sender and its receiver.
Each ledger has an integer index (its slot), and `slots[kind, row]` is the ledger that a row draws on.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, tee

import numpy as np
import pyarrow as pa

from lotflow.kernels.batches import (
    combine_codes,
    first_row_indices,
    group_starts,
    value_codes,
)
from lotflow.schema import MOVE_QTY

RANK = "priority_rank"
ELIGIBLE = "is_eligible"
PRECEDENCE = "precedence"

_CHUNK_ROWS = 2048

# Rows between checks that skip exhausted ledgers. With a longer interval, a typical group would end before a check.
_SKIP_CHECK_INTERVAL = 256

# Builds a row mask from allocated amounts and per-ledger columns such as `lot_capacity`.
RowFilter = Callable[[Mapping[str, np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class Ledger:
    """One kind of capacity constraint.

    Rows with the same `keys` share a balance, and each reports its capacity in the column `stated`.
    If the values conflict, the last distinct value in order of first appearance is used. `opening`
    is a SQL expression for the opening balance, evaluated on the first row with that value.
    """

    name: str
    keys: Sequence[str]
    stated: str
    opening: str

    @property
    def opening_column(self) -> str:
        return f"{self.name}_opening"


@dataclass(frozen=True)
class Rules:
    """Constraints, ordering and eligibility rules for an allocation.

    `order` is the priority order, which also resolves conflicting capacities. `precedence` is an
    optional numeric SQL expression used as an ascending sort key ahead of `order`. Rows that fail
    the SQL condition `eligible`, or would get less than `minimum`, are allocated nothing.
    """

    ledgers: Sequence[Ledger]
    order: Sequence[str]
    precedence: str | None = None
    eligible: str = "true"
    minimum: float = -math.inf


def assign_ledger_slots(rows: pa.Table, ledgers: Sequence[Ledger]) -> np.ndarray:
    """Return each row's ledger slots, offset so that they are unique across ledger kinds."""
    codes = {
        key: value_codes(rows[key])
        for key in {key for ledger in ledgers for key in ledger.keys}
    }
    slots = np.stack(
        [combine_codes(*(codes[key] for key in ledger.keys)) for ledger in ledgers]
    )
    sizes = slots.max(axis=1) + 1
    return slots + (np.cumsum(sizes) - sizes)[:, None]


def find_distinct_capacity_rows(
    rows: pa.Table, ledger: Ledger, ledger_slots: np.ndarray
) -> np.ndarray:
    """Return the index of the first row for each distinct (ledger, stated capacity) pair."""
    # Adding 0 normalizes -0.0 to 0.0, so they count as one value.
    values = rows[ledger.stated].to_numpy() + 0.0
    row_indices = np.arange(len(rows))
    first_index_by_slot = np.full(ledger_slots.max() + 1, len(rows))
    np.minimum.at(first_index_by_slot, ledger_slots, row_indices)
    # Nearly every row repeats the capacity in its ledger's first row and does not need to be hashed.
    first_indices = first_index_by_slot[ledger_slots]
    candidates = np.flatnonzero(
        (first_indices == row_indices) | (values != values[first_indices])
    )
    return candidates[
        first_row_indices(
            combine_codes(ledger_slots[candidates], value_codes(values[candidates]))
        )
    ]


def opening_balances(
    rows: pa.Table, ledgers: Sequence[Ledger], slots: np.ndarray
) -> np.ndarray:
    """Return each ledger's opening balance. `rows` must be in priority order."""
    balances = np.empty(slots.max() + 1)
    source_row_by_slot = np.zeros(len(balances), dtype=np.int64)
    for ledger, ledger_slots in zip(ledgers, slots):
        distinct_indices = find_distinct_capacity_rows(rows, ledger, ledger_slots)
        target_slots = ledger_slots[distinct_indices]
        np.maximum.at(source_row_by_slot, target_slots, distinct_indices)
        balances[target_slots] = rows[ledger.opening_column].to_numpy()[
            source_row_by_slot[target_slots]
        ]
    return balances


def allocation_order(rows: pa.Table, rules: Rules) -> np.ndarray:
    """Return the indices of eligible rows in allocation order. `rows` must be in priority order."""
    indices = np.flatnonzero(rows[ELIGIBLE].to_numpy())
    return (
        indices[np.argsort(rows[PRECEDENCE].to_numpy()[indices], kind="stable")]
        if rules.precedence
        else indices
    )


def allocate_greedily(
    slots: np.ndarray,
    opening: np.ndarray,
    minimum: float = -math.inf,
    remainders: list | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate each row, in order, its smallest ledger balance; return the amounts and closing balances.

    If `remainders` is given, each row's balances before its allocation are appended to it.
    """
    slots, balances, amounts = (
        np.ascontiguousarray(slots),
        opening.tolist(),
        np.zeros(slots.shape[1]),
    )
    # Unless a negative balance can refill it, an exhausted ledger stays exhausted and its rows can be skipped.
    # A balance below the minimum also counts as exhausted.
    is_exhausted = (opening == 0) | (opening < minimum)
    can_skip = remainders is None and (opening >= 0).all()
    pending = (
        np.flatnonzero(~is_exhausted.take(slots).any(axis=0))
        if can_skip
        else np.arange(len(amounts))
    )
    chunk_size = _SKIP_CHECK_INTERVAL if can_skip else _CHUNK_ROWS
    for start in range(0, len(pending), chunk_size):
        row_indices = pending[start : start + chunk_size]
        if can_skip and start:
            row_indices = row_indices[
                ~is_exhausted.take(slots.take(row_indices, axis=1)).any(axis=0)
            ]
        slots_by_kind = slots.take(row_indices, axis=1).tolist()
        # Lookups are lazy, so each row sees the balances as updated by the preceding rows.
        row_balances = zip(
            *(map(balances.__getitem__, ledger_slots) for ledger_slots in slots_by_kind)
        )
        available, selectors = tee(
            map(
                min,
                (
                    row_balances
                    if remainders is None
                    else _record_remainders(row_balances, remainders)
                ),
            )
        )
        # Most rows are allocated nothing, and `compress` skips them without interpreter overhead.
        for i, amount in compress(enumerate(available), selectors):
            if amount >= minimum:
                amounts[row_indices[i]] = amount
                for ledger_slots in slots_by_kind:
                    slot = ledger_slots[i]
                    balances[slot] = remaining = balances[slot] - amount
                    if remaining == 0 or remaining < minimum:
                        is_exhausted[slot] = True
    return amounts, np.array(balances)


def _record_remainders(
    row_balances: Iterable[tuple[float, ...]], remainders: list
) -> Iterator[tuple[float, ...]]:
    for balances in row_balances:
        remainders.extend(balances)
        yield balances


def allocate_rows(
    slots: np.ndarray,
    row_indices: np.ndarray,
    opening: np.ndarray,
    rules: Rules,
    columns: Sequence[str],
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Allocate the rows in `row_indices`; return per-row amounts and remainders, and closing balances."""
    remainder_columns = [f"{ledger.name}_left" for ledger in rules.ledgers]
    remainders = [] if set(remainder_columns) & set(columns) else None
    amounts, closing = allocate_greedily(
        slots[:, row_indices], opening, rules.minimum, remainders
    )
    results = {MOVE_QTY: np.zeros(slots.shape[1])}
    results[MOVE_QTY][row_indices] = amounts
    if remainders is not None:
        row_balances = np.full(slots.shape, np.nan)
        row_balances[:, row_indices] = np.reshape(
            remainders, (len(row_indices), len(slots))
        ).T
        results.update(zip(remainder_columns, row_balances))
    return results, closing


def expand_to_rows(
    balances: np.ndarray, suffix: str, slots: np.ndarray, rules: Rules
) -> dict[str, np.ndarray]:
    """Expand per-ledger values into per-row columns such as `lot_capacity`."""
    return {
        f"{ledger.name}_{suffix}": balances[ledger_slots]
        for ledger, ledger_slots in zip(rules.ledgers, slots)
    }


def is_move(results: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return a mask of rows with a positive allocation."""
    return results[MOVE_QTY] > 0


def is_move_or_negative(
    figures: Sequence[str], results: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return a mask of rows with a positive allocation or a negative value in any of the `figures` columns."""
    return np.logical_or.reduce(
        [is_move(results), *(results[name] < 0 for name in figures)]
    )


def allocate_groups(
    rules: Rules,
    keys: Sequence[str],
    columns: Sequence[str],
    keep: RowFilter | None,
    rows: pa.Table,
) -> pa.Table:
    """Allocate complete groups whose rows are in priority order, and return `columns`."""
    slots = assign_ledger_slots(rows, rules.ledgers)
    capacity = opening_balances(rows, rules.ledgers, slots)
    results, closing = allocate_rows(
        slots, allocation_order(rows, rules), capacity, rules, columns
    )
    results |= expand_to_rows(capacity, "capacity", slots, rules) | expand_to_rows(
        closing, "spare", slots, rules
    )
    if RANK in columns:
        starts = group_starts(rows, keys)
        results[RANK] = np.arange(1, len(rows) + 1) - np.repeat(
            starts, np.diff(starts, append=len(rows))
        )
    allocated = pa.table(
        {name: results[name] if name in results else rows[name] for name in columns}
    )
    return allocated.filter(keep(results)) if keep else allocated
