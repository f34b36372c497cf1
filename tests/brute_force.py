"""Brute-force reference implementations for verifying the planning algorithms on small inputs."""

import math
from collections import defaultdict
from collections.abc import Iterable

from lotflow.schema import (
    DESTINATION_KEY,
    ITEM_KEY,
    MOVE_KEY,
    SOURCE_KEY,
    SOURCE_LOT_KEY,
)

LEDGER_KEYS = {
    "lot": SOURCE_LOT_KEY,
    "source": SOURCE_KEY,
    "destination": DESTINATION_KEY,
}


def get_key(row, columns=MOVE_KEY) -> tuple:
    """Return the row's values for `columns` as a tuple."""
    return tuple(row[name] for name in columns)


def get_quantities_by_move(
    rows: Iterable, column: str = "optimized_move_qty"
) -> dict[tuple, float]:
    """Return a plan's positive quantities, indexed by move key."""
    return {get_key(row): row[column] for row in rows if row[column] > 0}


def group_by_item(rows: Iterable) -> dict[tuple, list]:
    """Group rows by item, preserving input order."""
    rows_by_item = defaultdict(list)
    for row in rows:
        rows_by_item[get_key(row, ITEM_KEY)].append(row)
    return rows_by_item


def allocate_greedily(
    candidates: Iterable[dict], ledgers=LEDGER_KEYS
) -> dict[tuple, float]:
    """Allocate to candidates in input order, up to their `<ledger>_capacity` values, which must be non-negative."""
    allocated, moves = defaultdict(float), {}
    for row in candidates:
        accounts = [(name, get_key(row, keys)) for name, keys in ledgers.items()]
        quantity = min(
            row[f"{name}_capacity"] - allocated[name, key] for name, key in accounts
        )
        if quantity > 0:
            moves[get_key(row)] = quantity
            for account in accounts:
                allocated[account] += quantity
    return moves


def assert_within_capacities(
    plan: dict[tuple, float], candidates: Iterable[dict]
) -> None:
    """Assert that every move is a candidate and that no lot, source or destination capacity is exceeded."""
    candidates_by_move = {get_key(row): row for row in candidates}
    for name, keys in LEDGER_KEYS.items():
        allocated = defaultdict(float)
        for move, quantity in plan.items():
            allocated[get_key(candidates_by_move[move], keys)] += quantity
            assert (
                allocated[get_key(candidates_by_move[move], keys)]
                <= candidates_by_move[move][f"{name}_capacity"] + 1e-9
            )


def compute_optimal_score(candidates: Iterable[dict], score_fn) -> float:
    """Return the maximum total score for one item, using min-cost flow with one edge per distinct candidate."""
    residual, edge_gains = defaultdict(float), {}
    for row in candidates:
        lot, source, destination = (
            (name, get_key(row, keys)) for name, keys in LEDGER_KEYS.items()
        )
        for tail, head, capacity, gain in [
            ("start", source, row["source_capacity"], 0),
            (source, lot, row["lot_capacity"], 0),
            (lot, destination, math.inf, score_fn(row)),
            (destination, "end", row["destination_capacity"], 0),
        ]:
            if (tail, head) not in edge_gains:
                residual[tail, head], edge_gains[tail, head], edge_gains[head, tail] = (
                    capacity,
                    gain,
                    -gain,
                )
    total_score, unreached = 0.0, (-math.inf, [])
    while True:
        best_paths, improved = {"start": (0.0, [])}, True
        while improved:
            improved = False
            for (tail, head), gain in edge_gains.items():
                path_gain, path = best_paths.get(tail, unreached)
                if (
                    residual[tail, head] > 0
                    and path_gain + gain > best_paths.get(head, unreached)[0] + 1e-9
                ):
                    best_paths[head], improved = (
                        path_gain + gain,
                        [*path, (tail, head)],
                    ), True
        gain, path = best_paths.get("end", unreached)
        if gain <= 1e-9:
            return total_score
        flow = min(residual[edge] for edge in path)
        total_score += flow * gain
        for tail, head in path:
            residual[tail, head] -= flow
            residual[head, tail] += flow


def sum_units_by_key(plan: dict[tuple, float], columns) -> dict[tuple, float]:
    """Sum a plan's units, grouped by a subset of the move key columns."""
    totals = defaultdict(float)
    for move, units in plan.items():
        totals[get_key(dict(zip(MOVE_KEY, move)), columns)] += units
    return totals


def get_residual_candidates(
    plan: dict[tuple, float], candidates: Iterable[dict], ledgers=LEDGER_KEYS
) -> list[dict]:
    """Return the candidates with capacity remaining after `plan`, adding `<ledger>_left`. Assert no capacity is exceeded."""
    allocated = {name: sum_units_by_key(plan, keys) for name, keys in ledgers.items()}
    residual_candidates = []
    for row in {get_key(row): row for row in candidates}.values():
        remaining = {
            f"{name}_left": row[f"{name}_capacity"]
            - allocated[name][get_key(row, ledgers[name])]
            for name in ledgers
        }
        assert min(remaining.values()) >= 0
        if min(remaining.values()) > 0:
            residual_candidates.append(row | remaining)
    return residual_candidates
