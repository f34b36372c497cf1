"""Tests that packed postings yield exactly the pairs with a shared key and avoid hot-key skew."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from lotflow.llm.postings import pack_postings, find_shared_pairs
from lotflow.llm.words import mix_hash64


def get_emitted_postings(keys, batch_rows, buckets):
    """Pack postings batch by batch, assigning `keys[i]` to node i."""
    batches = np.split(np.arange(len(keys)), range(batch_rows, len(keys), batch_rows))
    return pa.Table.from_batches(
        pack_postings(nodes, mix_hash64(keys[nodes].astype(np.uint64)), buckets)
        for nodes in batches
    )


def holders(pairs):
    nodes_by_key = defaultdict(list)
    for node, key in sorted(pairs):
        nodes_by_key[key].append(node)
    return sorted(nodes_by_key.values())


def test_finds_shared_keys_within_and_across_batches(spark):
    keys = np.random.default_rng(0).integers(1, 6000, 3000)
    keys[::3] = 0
    shared_pairs = find_shared_pairs(
        spark.createDataFrame(get_emitted_postings(keys, batch_rows=400, buckets=7))
    ).collect()
    assert holders(shared_pairs) == [
        nodes for nodes in holders(enumerate(keys)) if len(nodes) > 1
    ]


def test_hot_key_is_sent_to_its_bucket_once_per_batch():
    rows = get_emitted_postings(np.full(5000, 9), batch_rows=100, buckets=7).to_pandas()
    counts_by_salt = rows.nodes.map(len).groupby(rows.salt).sum()
    assert (counts_by_salt.sum(), counts_by_salt[-1], counts_by_salt.max()) == (
        5000,
        50,
        99,
    )


def test_empty_batch_emits_no_postings():
    assert len(get_emitted_postings(np.array([], int), batch_rows=1, buckets=7)) == 0
