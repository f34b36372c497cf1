"""Property-based tests for the kernels that run inside Spark tasks. No Spark session is needed."""

import sys
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotflow.kernels import batches, ledgers
from lotflow.kernels.batches import combine_codes, rebatch_by_group
from lotflow.kernels.blocks import PACKED_BLOCK_COLUMNS, STATED_CAPACITY_COLUMNS, pack
from lotflow.kernels.ledgers import (
    ELIGIBLE,
    Ledger,
    Rules,
    find_distinct_capacity_rows,
    allocate_greedily,
)
from lotflow.kernels.networks import best_flows
from tests.brute_force import compute_optimal_score

quarters = st.integers(0, 40).map(lambda count: count / 4)
scores = st.integers(-8, 20).map(lambda count: count / 10)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@deterministic_settings
@given(st.lists(st.integers(0, 6)).map(sorted), st.lists(st.integers(0, 30)))
def test_rebatching_preserves_rows_and_never_splits_groups(keys, split_points):
    batch = pa.record_batch(
        {"key": pa.array([key or None for key in keys], pa.int64())}
    )
    bounds = sorted(min(offset, len(keys)) for offset in (0, *split_points, len(keys)))
    batches = [batch.slice(start, end - start) for start, end in pairwise(bounds)]
    keys_per_table = [
        table["key"].to_pylist() for table in rebatch_by_group(batches, ["key"])
    ]
    assert [key for table_keys in keys_per_table for key in table_keys] == batch[
        "key"
    ].to_pylist()
    assert sum(len(set(table_keys)) for table_keys in keys_per_table) == len(set(keys))


def test_non_contiguous_block_is_packed_as_two_blocks():
    rules = Rules([Ledger("bin", ["bin"], "size", "size")], order=[])
    positions = [0, 1, 5, 6, 7, 8]
    sizes = [3.0] * len(positions)
    columns = {
        "block": [0, 0, 0, 0, 7, 7],
        "turn": positions,
        "standing": positions,
        "size": sizes,
        "bin_opening": sizes,
    }
    packed = pack(
        rules,
        [*PACKED_BLOCK_COLUMNS, *STATED_CAPACITY_COLUMNS],
        pa.table(columns | {"bin": list("abaabb"), ELIGIBLE: [True] * len(positions)}),
    )
    assert packed.filter(packed["kind"].is_null())["block"].to_pylist() == [0, 5, 7]
    assert packed["standing"].drop_null().to_pylist() == [0, 1, 5, 7]


@deterministic_settings
@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 3), min_size=1),
    st.lists(quarters, min_size=12, max_size=12),
)
def test_greedy_allocation_respects_capacities_and_is_maximal(rows, capacities):
    slots = np.array(rows).T + [[0], [4], [8]]
    opening = np.array(capacities)
    amounts, closing = allocate_greedily(slots, opening)
    consumed = np.bincount(slots.ravel(), np.tile(amounts, 3), minlength=12)
    assert (closing == opening - consumed).all() and (closing >= 0).all()
    assert (closing[slots].min(axis=0) == 0).all()


def count_executed_lines(func):
    """Call `func` and return its result and the number of Python lines executed."""
    events, previous_tracer = [], sys.gettrace()

    def record_event(frame, event, arg):
        events.append(event)
        return record_event

    sys.settrace(record_event)
    try:
        return func(), events.count("line")
    finally:
        sys.settrace(previous_tracer)


def test_allocation_short_circuits_when_receiver_is_full():
    slots = np.stack([np.zeros(500_000, int), 1 + np.arange(500_000) % 9])
    (amounts, _), line_count = count_executed_lines(
        lambda: allocate_greedily(slots, np.arange(10.0))
    )
    assert not amounts.any() and line_count < 100


def test_receiver_is_skipped_once_capacity_falls_below_minimum():
    slots = np.stack([np.zeros(100_000, int), np.arange(1, 100_001)])
    (amounts, closing), line_count = count_executed_lines(
        lambda: allocate_greedily(slots, np.array([14.0, *[6.0] * 100_000]), minimum=5)
    )
    assert (
        amounts[amounts != 0].tolist() == [6, 6]
        and closing[0] == 2
        and line_count < 10_000
    )


def test_zero_allocation_rows_skip_python_loop_despite_negative_balance():
    slots = np.stack([np.zeros(5000, int), np.arange(1, 5001)])
    (amounts, _), line_count = count_executed_lines(
        lambda: allocate_greedily(slots, np.array([3.0, -1.0, *[2.0] * 4999]))
    )
    assert amounts.tolist() == [-1, 2, 2, *[0] * 4997] and line_count < 500


@deterministic_settings
@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 3), min_size=1),
    st.lists(scores, min_size=12, max_size=12)
    | st.lists(quarters, min_size=12, max_size=12),
    st.sampled_from([-np.inf, -0.3, 0, 0.5, 2]),
)
def test_greedy_allocation_matches_sequential_reference(rows, capacities, minimum):
    slots = np.array(rows).T + [[0], [4], [8]]
    remaining = np.array(capacities)
    expected = []
    for row_slots in slots.T:
        expected.append(
            remaining[row_slots].min() if remaining[row_slots].min() >= minimum else 0
        )
        remaining[row_slots] -= expected[-1]
    amounts, closing = allocate_greedily(slots, np.array(capacities), minimum)
    assert amounts.tolist() == expected and closing.tolist() == remaining.tolist()


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.sampled_from("ABCD"), scores, quarters.filter(bool)),
        min_size=1,
        max_size=10,
    ),
    st.dictionaries(st.sampled_from(list(product("ABCD", "WXYZ"))), scores, min_size=1),
    st.fixed_dictionaries(dict.fromkeys("ABCDWXYZ", quarters)),
)
def test_optimal_flows_match_lot_level_brute_force_score(tiers, routes, limits):
    tiers = sorted(tiers, key=lambda tier: -tier[1])
    columns = [
        "item",
        "source_branch",
        "destination_branch",
        "score",
        "units",
        "branch_limit",
    ]
    rows = [
        (1, sender, None, score, units, limits[sender])
        for sender, score, units in tiers
    ]
    rows += [
        (1, *route, score, None, limits[route[1]]) for route, score in routes.items()
    ]
    flows = best_flows(
        ["item"], pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    ).to_pylist()

    flow_by_branch = dict.fromkeys(limits, 0.0)
    total_score = 0.0
    for flow in flows:
        flow_by_branch[flow["source_branch"]] += flow["flow_qty"]
        flow_by_branch[flow["destination_branch"]] += flow["flow_qty"]
        total_score += (
            flow["flow_qty"] * routes[flow["source_branch"], flow["destination_branch"]]
        )
    assert all(flow_by_branch[branch] <= limits[branch] for branch in limits)
    for sender, score, units in tiers:
        total_score += min(units, flow_by_branch[sender]) * score
        flow_by_branch[sender] -= min(units, flow_by_branch[sender])
    assert not any(flow_by_branch[sender] for sender in "ABCD")

    candidates = [
        dict.fromkeys(["sku_number", "sku_source", "inventory_location_code"])
        | {
            "source_branch": sender,
            "lot_number": lot_number,
            "destination_branch": receiver,
            "score": score + route_score,
        }
        | {
            "lot_capacity": units,
            "source_capacity": limits[sender],
            "destination_capacity": limits[receiver],
        }
        for lot_number, (sender, score, units) in enumerate(tiers)
        for (origin, receiver), route_score in routes.items()
        if origin == sender
    ]
    assert total_score == pytest.approx(
        compute_optimal_score(candidates, lambda row: row["score"])
    )


def test_combined_codes_do_not_collide_on_overflow():
    large_codes = np.array([0, 0, 2**32 - 1, 0])
    assert combine_codes(np.array([0, 1, 2, 0]), large_codes, large_codes).tolist() == [
        0,
        1,
        2,
        0,
    ]


def test_duplicate_capacities_are_not_hashed(monkeypatch):
    original_value_codes = batches.value_codes
    hashed_counts = []
    monkeypatch.setattr(
        batches,
        "value_codes",
        lambda values: hashed_counts.append(len(values))
        or original_value_codes(values),
    )
    table = pa.table({"size": [5.0] * 996 + [7.0, 5.0, 7.0, 8.0]})
    first_indices = find_distinct_capacity_rows(
        table, Ledger("bin", ["bin"], "size", "size"), np.arange(1, 1001) % 2
    )
    assert first_indices.tolist() == [0, 1, 996, 999] and max(hashed_counts) == 5


def test_typical_group_rows_are_pruned_soon_after_demand_is_met(monkeypatch):
    min_calls = []
    monkeypatch.setattr(
        ledgers,
        "min",
        lambda balances: min_calls.append(balances) or min(balances),
        raising=False,
    )
    amounts, _ = allocate_greedily(
        np.array([np.arange(2000), np.full(2000, 2000)]), np.append(np.ones(2000), 2.5)
    )
    assert amounts.tolist() == [1, 1, 0.5, *[0] * 1997] and len(min_calls) < 500
