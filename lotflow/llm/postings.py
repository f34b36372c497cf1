"""Find the few postings with a shared key in a very large set of (node, hashed key) postings.

Shuffling one row per posting would be dominated by row overhead. Instead, keys are partitioned into buckets
of bounded size, and each batch packs its postings for a bucket into arrays of nodes and short tags. Only a
key's first occurrence in a batch is sent to the bucket unsalted. Later occurrences are already known to be
shared and are salted, so a hot key, such as one held by a third of all nodes, never lands in a single task.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lotflow.operators.groups import map_groups
from lotflow.session import task_count

POSTING_BATCH_SCHEMA = (
    "bucket bigint, salt bigint, nodes array<bigint>, tags array<int>"
)

# A tag holds this many bits of its key, followed by a flag bit set when the key is already known to be shared.
_TAG_BITS = 31

# At this bucket size, about 1 in 2,000 keys has a tag collision. Colliding keys are treated as equal.
_PAIRS_PER_BUCKET = 2**20

# Buckets are hash partitioned, so the load is only balanced if each task gets several.
_MIN_BUCKETS_PER_TASK = 8


def bucket_count(spark: SparkSession, num_postings: int) -> int:
    """Return the number of buckets needed for an estimated number of postings."""
    return max(
        _MIN_BUCKETS_PER_TASK * task_count(spark),
        math.ceil(num_postings / _PAIRS_PER_BUCKET),
    )


def pack_postings(
    nodes: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack one batch of distinct (non-negative node, uint64 hash) pairs into `POSTING_BATCH_SCHEMA` rows."""
    keys = (hashes % (num_buckets << _TAG_BITS)).astype(np.int64)
    is_shared, is_repeat = _duplicate_masks(keys)
    group_ids = (keys >> _TAG_BITS) * 2 + is_repeat
    order = np.argsort(group_ids, kind="stable")
    offsets = np.flatnonzero(np.diff(group_ids[order], prepend=-1, append=-2)).astype(
        np.int32
    )
    first_idx = order[offsets[:-1]]
    return pa.record_batch(
        {
            "bucket": keys[first_idx] >> _TAG_BITS,
            "salt": np.where(is_repeat[first_idx], nodes[first_idx], -1),
            "nodes": pa.ListArray.from_arrays(offsets, nodes[order]),
            "tags": pa.ListArray.from_arrays(
                offsets, (keys * 2 + is_shared).astype(np.int32)[order]
            ),
        }
    )


def find_shared_pairs(packed_postings: DataFrame) -> DataFrame:
    """Return the `node` and `key` of each posting whose key is shared by multiple nodes. Equal hashes have equal keys."""
    return map_groups(
        packed_postings,
        ["bucket", "salt"],
        _unpack_shared_postings,
        "node bigint, key bigint",
    )


def _unpack_shared_postings(rows: pa.Table) -> pa.Table:
    tags = pc.list_flatten(rows["tags"]).to_numpy().view(np.uint32)
    keys = (
        np.repeat(
            rows["bucket"].to_numpy() << _TAG_BITS,
            pc.list_value_length(rows["tags"]).to_numpy(),
        )
        | tags >> 1
    )
    is_shared = _duplicate_masks(keys)[0] | (tags & 1 == 1)
    return (
        pa.table({"node": pc.list_flatten(rows["nodes"]), "key": keys})
        .filter(is_shared)
        .combine_chunks()
    )


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but the first occurrence of each."""
    # Use a stable sort so that a task retried on different hardware produces the same output.
    order = np.argsort(keys, kind="stable")
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_shared, is_repeat = np.zeros((2, len(keys)), bool)
    is_shared[order[duplicate_idx]] = is_repeat[order[duplicate_idx + 1]] = True
    return is_shared | is_repeat, is_repeat
