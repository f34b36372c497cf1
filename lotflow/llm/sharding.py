"""Build size-balanced shards that co-locate identical texts, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the
largest spread are merged, pairing the largest shard of one with the smallest of the other, until one
remains. Large inputs are first hash-partitioned into blocks that are balanced independently; their
shards become the groups of the next level. Each task holds at most about one block at a time.
"""

import heapq
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns
from lotflow.kernels.batches import group_slices
from lotflow.llm.corpus import ROW_KEY
from lotflow.operators.groups import in_blocks, map_groups
from lotflow.operators.scans import with_row_number_from_blocks
from lotflow.sources.scratch import materialize, materialize_with_cleanup

BLOCK_GROUPS = 16_384


def assign_shards(
    docs: DataFrame, shards: int, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """Assign each row of `doc_id` and `text` a `size`, a 0-based `shard` and a contiguous 0-based `slot` within it.

    A document's size is its UTF-8 byte length plus one for a separator. Identical texts get consecutive
    slots in the same shard, ordered by id, so a group larger than the average shard size skews its shard
    by the excess. Null texts stay null but are sized and grouped as empty strings. Duplicate rows and
    rows with a null id get their own slots. Ties are broken by text hash, so the result is independent
    of input order. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    texts = docs.selectExpr(f"{ROW_KEY} AS row_key", "text")

    def assign_slots() -> DataFrame:
        sized = with_columns(
            texts,
            item="unhex(md5(coalesce(text, '')))",
            size="coalesce(octet_length(text), 0) + 1L",
        )
        rows = materialize(sized.drop("text"))
        groups = rows.groupBy("item").agg(*named_columns(size="sum(size)"))
        blocks = in_blocks(
            rows.join(balance_shards(groups, shards, block_groups), "item"),
            ["shard", "item", "row_key"],
        )
        return with_row_number_from_blocks(blocks, ["shard"], "slot").selectExpr(
            "row_key", "size", "shard", "slot - 1 AS slot"
        )

    joined = materialize_with_cleanup(docs.sparkSession, assign_slots).join(
        texts.dropDuplicates(["row_key"]), "row_key"
    )
    return joined.selectExpr("row_key.doc_id", "text", "size", "shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def balance_shards(
    items: DataFrame, shards: int, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """Assign each distinct `item` to a `shard` so that total `size` is nearly equal across shards."""
    items = materialize(items)
    num_items = items.count()
    max_block_items = max(block_groups, 16 * shards)
    # Use enough blocks that the final level has many small bundles to balance against a single large group.
    num_blocks = (
        1
        if num_items <= max_block_items
        else max(math.ceil(num_items / max_block_items), max_block_items // shards)
    )
    bucketed = items.selectExpr(
        "item", "size", f"pmod(xxhash64(item), {num_blocks}) AS block"
    )
    schema = f"{bucketed.schema.toDDL()}, shard int"
    assigned = materialize(
        map_groups(
            bucketed,
            ["block"],
            partial(_assign_block_shards, shards),
            schema,
            order=["item"],
        )
    )
    if num_blocks == 1:
        return assigned.select("item", "shard")
    bundled = assigned.selectExpr("item", "size", f"block * {shards} + shard AS bundle")
    bundle_sizes = (
        bundled.groupBy("bundle")
        .agg(*named_columns(size="sum(size)"))
        .withColumnRenamed("bundle", "item")
    )
    bundle_assignments = balance_shards(
        bundle_sizes, shards, block_groups
    ).withColumnRenamed("item", "bundle")
    return bundled.join(bundle_assignments, "bundle").select("item", "shard")


def largest_differencing(sizes: Sequence[int], shards: int) -> np.ndarray:
    """Return the shard assigned to each size. Shard totals differ by at most the largest size."""

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        """Key a partial partition by its negated spread. `subsets` lists its non-empty shards as (total, root item)."""
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == shards else 0) - subsets[0][
            0
        ], subsets

    heap = [make_heap_entry([(size, index)]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        # The largest shards on each side pair with empty ones; only the smallest `overlap` shards are merged.
        overlap = max(0, len(left) + len(right) - shards)
        combined = left[: len(left) - overlap] + right[: len(right) - overlap]
        for (left_size, root), (right_size, child) in zip(
            left[len(left) - overlap :], reversed(right), strict=False
        ):
            combined.append((left_size + right_size, root))
            merges.append((child, root))
        heapq.heappush(heap, make_heap_entry(combined))
    assignments = np.zeros(len(sizes), np.int32)
    for shard, (_, root) in enumerate(heap[0][1] if heap else []):
        assignments[root] = shard
    for child, root in reversed(merges):
        assignments[child] = assignments[root]
    return assignments


def _assign_block_shards(shards: int, rows: pa.Table) -> pa.Table:
    sizes = rows["size"].to_pylist()
    assignments = [
        largest_differencing(sizes[block], shards)
        for block in group_slices(rows, ["block"])
    ]
    return rows.append_column("shard", pa.array(np.concatenate(assignments)))
