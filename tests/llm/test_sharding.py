"""Tests that shards are balanced, co-locate identical texts and have contiguous slot numbers."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lotflow.llm.jobs import balanced_shards
from lotflow.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.samples import to_multiset, documents, generate_prose


def compute_shard_sizes(sizes, num_shards):
    return np.bincount(largest_differencing(sizes, num_shards), sizes, num_shards)


def get_validated_shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(sizes.values())


def test_largest_differencing_matches_worked_examples():
    # Greedy largest-first assignment would give 13 and 17.
    assert sorted(compute_shard_sizes([8, 7, 6, 5, 4], 2)) == [14, 16]
    # (5, 5, 5) is already balanced, so (4, 4, 3) and (3, 1, 0) merge first, giving (6, 5, 4).
    assert sorted(compute_shard_sizes([5, 5, 5, 4, 4, 3, 3, 1], 3)) == [9, 10, 11]


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=60))
def test_two_shard_imbalance_equals_karmarkar_karp_residual(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    assert np.ptp(compute_shard_sizes(sizes, 2)) == remaining[0]


@given(st.lists(st.integers(1, 50), min_size=1, max_size=60), st.integers(1, 9))
def test_shard_imbalance_is_bounded_by_largest_group(sizes, num_shards):
    assert len(compute_shard_sizes(sizes, num_shards)) == num_shards and np.ptp(
        compute_shard_sizes(sizes, num_shards)
    ) <= max(sizes)


def test_block_assignment_balances_skew_and_preserves_edge_case_rows(spark, tmp_path):
    rows = [(doc_id, generate_prose(doc_id, 5 + doc_id % 90)) for doc_id in range(900)]
    rows += [(doc_id, generate_prose(0, 15)) for doc_id in range(1000, 1450)]
    rows += [
        (2000, None),
        (2001, ""),
        (None, "é😀"),
        rows[5],
        (6, "a reused id"),
        (2002, generate_prose(1, 9_000)),
    ]
    write_shards(
        assign_shards(documents(spark, rows), shards=4, block_groups=256),
        str(tmp_path / "shards"),
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in written_rows)
    assert len({(row.text or "", row.shard) for row in written_rows}) == len(
        {row.text or "" for row in written_rows}
    )
    sizes = get_validated_shard_sizes(written_rows)
    assert len(sizes) == 4 and sizes[-1] < 1.01 * sizes[0]


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(doc_id, f"text {doc_id % 20:02}") for doc_id in range(40)]
    forward_df, reversed_df = (
        assign_shards(documents(spark, *args), 3)
        for args in [(rows, 1), (rows[::-1], 4)]
    )
    assert to_multiset(forward_df, "doc_id", "shard", "slot") == to_multiset(
        reversed_df, "doc_id", "shard", "slot"
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_job_balances_sample_data_within_a_few_bytes(spark, medium_dir):
    sizes = get_validated_shard_sizes(balanced_shards(spark, medium_dir).collect())
    assert len(sizes) == 8 and sizes[-1] - sizes[0] < 20
