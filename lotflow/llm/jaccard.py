"""Exact Jaccard self-join of documents, computed as a blocked product of their sparse n-gram incidence matrix.

The matrix has one row per distinct shingle set and one column per shingle. Multiplying it by its
transpose gives all pairwise overlaps. A set of size s needs an overlap of at least threshold * s, and
this bound prunes nearly all of the product before it is computed:

1. Drop rows with too many shingles that occur in no other row. A sample of the columns is enough to
   rule out most rows, so only that sample is shuffled for all documents.
2. Among the remaining rows, merge columns that occur in the same rows into one weighted column.
3. Apply prefix filtering: with columns ordered rarest first, a matching pair's first shared column must
   have enough weight remaining in both rows. Each prefix column assigns its row to the block of that
   column's minimum node, so common passages create no blocks.
4. Collapse rows of equal size that differ only in unshared shingles, such as filled-in templates.
5. Multiply each block's rows tile by tile, discarding pairs below their bound within the tile.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.llm.corpus import (
    split_by_key_filter,
    select_keyed_texts,
    select_unique_documents,
)
from lotflow.llm.links import (
    TILE_ROWS,
    connect_in_blocks,
    group_exact_duplicates,
    label_rows,
    link_in_blocks,
)
from lotflow.llm.sparse import SparseRows
from lotflow.llm.words import (
    Characters,
    build_whitespace_symbol_table,
    chunk_text_batches,
)
from lotflow.operators.joins import join_summary
from lotflow.session import task_count
from lotflow.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    delete_materialized,
)

# Fraction of columns sampled to prefilter rows, as a multiple of the fraction of a set that a match may lack.
_SCREENED_SLACKS = 1.75

# The sampled columns are shuffled in this many passes, so only one pass's shuffle files are on disk at a time.
_SCREENED_PANELS = 2


def jaccard_groups(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link all documents whose sets of `n`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per input row (`doc_id`,
    `text`): `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component),
    `n_links` (the number of other rows linked directly) and `row_key`. The threshold is inclusive.

    A text with fewer than `n` words is a single shingle. A text that is null or has no words has no
    shingles and no links. Texts are never truncated. Repeated rows are treated as exact duplicates, and
    rows with a null or duplicate id are matched on their own text. Other columns are ignored regardless
    of their names, and an empty table gives no rows.
    """
    labelled = _label_components(
        docs, n, _as_fraction(threshold), partial(link_in_blocks, tile_rows=tile_rows)
    )
    return labelled.drop("is_linked")


def jaccard_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the same rows as `jaccard_groups`, with an `is_linked` flag instead of `n_links`.

    Counting links compares all pairs in a cluster of near duplicates. This compares each row with only a few tiles of rows.
    """
    bound = _as_fraction(threshold)
    link_fn = partial(
        connect_in_blocks,
        within_reach=partial(_find_candidate_sides, bound),
        tile_rows=tile_rows,
    )
    return _label_components(docs, n, bound, link_fn).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each `jaccard_groups` component, preserving all columns.

    Repeated rows are deduplicated. Texts with no words are never grouped, so they are all kept.
    """
    groups = jaccard_components(docs, n, threshold)
    candidates, unaffected = split_by_key_filter(
        docs, groups.filter("is_linked OR n_shingles = 0")
    )
    return unaffected.union(
        select_unique_documents(candidates, groups.filter("doc_id <=> component_id"))
    )


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _label_components(
    docs: DataFrame, n: int, bound: Fraction, link_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Run the self-join and materialize the component labels. `link_fn` selects the tiles to multiply in each block."""
    if n < 1 or not 0 < bound <= 1:
        raise ValueError("n must be positive, and threshold above 0 and at most 1")
    spark = docs.sparkSession

    def build_labels() -> DataFrame:
        sampled_sets = materialize(
            _build_shingle_sets(
                select_keyed_texts(docs), n, min(1.0, _SCREENED_SLACKS * (1 - bound))
            )
        )
        rows = with_columns(
            materialize(sampled_sets.drop("shingles")), id="row_key.doc_id"
        )
        exact_groups = group_exact_duplicates(rows, "row_key", "size")
        candidates = materialize_with_cleanup(
            spark, lambda: _prune_classes(exact_groups, sampled_sets, bound)
        )
        delete_materialized(sampled_sets)
        nodes = materialize_with_cleanup(
            spark,
            lambda: _assign_blocks(_build_incidence_matrix(docs, candidates, n), bound),
        )
        equivalents = materialize(_find_equivalent_nodes(nodes, bound))
        joined = nodes.join(
            equivalents.select("node", "head", "all_copies"), "node", "left"
        )
        representatives = with_columns(
            joined.filter("head IS NULL OR head = node"),
            copies="coalesce(all_copies, copies)",
        )
        links = link_fn(
            representatives.select(*nodes.columns),
            partial(_make_overlap_comparator, bound),
            "size(columns)",
        )
        columns = [
            "id AS doc_id",
            "size AS n_shingles",
            "component_id",
            "is_linked",
            "n_links",
            "row_key",
        ]
        return label_rows(
            rows,
            exact_groups,
            links.union(_expand_equivalent_links(equivalents, links)),
        ).selectExpr(*columns)

    return materialize_with_cleanup(spark, build_labels)


def _build_shingle_sets(texts: DataFrame, n: int, fraction: float) -> DataFrame:
    """Replace `text` with its shingle set's `size`, `content` digest, and the `shingles` in a `fraction` of the hash space."""
    schema = f"{texts.drop('text').schema.toDDL()}, size bigint, content binary, shingles array<bigint>"
    return texts.mapInArrow(
        partial(_shingle_batches, n, min(int(fraction * 2**64), 2**64 - 1)), schema
    )


def _shingle_batches(
    n: int, last_column: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_whitespace_symbol_table()
    for chunk in chunk_text_batches(batches):
        words = Characters.of(chunk["text"]).words(symbol_table)
        hashes, _ = words.ngrams(n)
        sizes, digests, samples = [], [], []
        for start, stop in pairwise(words.bounds.tolist()):
            sorted_hashes = np.sort(
                hashes[start : min(stop, max(start + 1, stop - n + 1))]
            )
            shingles = np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
            samples.append(shingles[shingles <= last_column].view(np.int64))
        columns = {
            "size": pa.array(sizes, pa.int64()),
            "content": pa.array(digests, pa.binary()),
            "shingles": pa.array(samples, pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in chunk.column_names if name != "text"}
            | columns
        )


def _meets_threshold(overlap: str, bound: Fraction) -> str:
    return f"({overlap}) * {bound.denominator} >= size * {bound.numerator}"


def _prune_classes(
    exact_groups: DataFrame, sampled_sets: DataFrame, bound: Fraction
) -> DataFrame:
    """Keep the exact-duplicate groups that can still meet the threshold without their unshared sampled shingles."""
    entries = sampled_sets.selectExpr("xxhash64(content) AS holder", "shingles")
    entries = entries.selectExpr("holder", "explode(shingles) AS shingle")
    partial_counts = []
    for pass_index in range(_SCREENED_PANELS):
        by_shingle = entries.filter(
            f"pmod(shingle, {_SCREENED_PANELS}) = {pass_index}"
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            *named_columns(holder="min(holder)", other="max(holder)")
        ).filter("holder = other")
        partial_counts.append(
            materialize(
                unshared.groupBy("holder").agg(*named_columns(unshared="count(*)"))
            )
        )
    unshared_counts = (
        union_all(partial_counts)
        .groupBy("holder")
        .agg(*named_columns(unshared="sum(unshared)"))
    )
    joined = with_columns(exact_groups, holder="xxhash64(content)").join(
        unshared_counts, "holder", "left"
    )
    return joined.filter(
        _meets_threshold("size - coalesce(unshared, 0)", bound)
    ).select("row_key", "node", "copies")


def _build_incidence_matrix(
    docs: DataFrame, exact_groups: DataFrame, n: int
) -> DataFrame:
    """Build each group's full matrix row, as one (`node`, `copies`, `size`, `shingle`) record per entry."""
    candidate_docs, _ = split_by_key_filter(docs, exact_groups)
    node_texts = (
        select_keyed_texts(candidate_docs)
        .join(exact_groups, "row_key")
        .drop("row_key")
        .dropDuplicates(["node"])
    )
    shingle_sets = materialize(
        _build_shingle_sets(
            node_texts.repartition(task_count(docs.sparkSession), "node"), n, 1.0
        )
    )
    return shingle_sets.selectExpr(
        "node", "copies", "size", "explode(shingles) AS shingle"
    )


def _assign_blocks(entries: DataFrame, bound: Fraction) -> DataFrame:
    """Return the merged `columns`, their `weights` and the `blocks` of each `node` that can meet the threshold."""
    shingle_aggs = named_columns(
        holders="count(*)", block="min(node)", column="bit_xor(xxhash64(node))"
    )
    shared_shingles = (
        entries.groupBy("shingle").agg(*shingle_aggs).filter("holders > 1")
    )
    merged = join_summary(entries, shared_shingles, ["shingle"]).groupBy(
        "node", "copies", "size", "holders", "block", "column"
    )
    suffix_weight = "sum(weight) OVER (PARTITION BY node ORDER BY holders DESC, block DESC, column DESC)"
    weighted = with_columns(
        merged.agg(*named_columns(weight="count(*)")), from_here_on=suffix_weight
    )
    rows = weighted.groupBy("node", "copies", "size").agg(
        *named_columns(
            entries="collect_list(struct(column, weight))",
            blocks=f"array_sort(collect_set(IF({_meets_threshold('from_here_on', bound)}, block, NULL)))",
        )
    )
    unzipped = with_columns(rows, columns="entries.column", weights="entries.weight")
    return unzipped.filter("size(blocks) > 0").drop("entries")


def _find_equivalent_nodes(nodes: DataFrame, bound: Fraction) -> DataFrame:
    """Find nodes with the same size and shared columns, which therefore have equal overlap with every other row.

    Each `node` gets its group's minimum node as `head`, total copies as `all_copies`, and a `link_each_other` flag.
    """
    overlap = "aggregate(weights, 0L, (total, weight) -> total + weight)"
    signatures = with_columns(
        nodes, columns="sort_array(columns)", overlap=overlap
    ).selectExpr(
        "node",
        "copies",
        "xxhash64(size, columns) AS high",
        "xxhash64(columns, size) AS low",
        f"overlap * {bound.denominator} >= (2 * size - overlap) * {bound.numerator} AS link_each_other",
    )
    groups = signatures.groupBy("high", "low").agg(
        *named_columns(head="min(node)", last="max(node)", all_copies="sum(copies)")
    )
    return join_summary(signatures, groups.filter("head < last"), ["high", "low"]).drop(
        "high", "low", "last"
    )


def _expand_equivalent_links(equivalents: DataFrame, links: DataFrame) -> DataFrame:
    """Return the rows missing from `links`: each head's links propagated to its group, plus links within the group."""
    endpoints = links.selectExpr("stack(2, node, links, parent, 0L) AS (head, links)")
    joined = join_summary(
        equivalents,
        endpoints.groupBy("head").agg(*named_columns(outward="sum(links)")),
        ["head"],
        "left",
    )
    link_count = "IF(node = head, 0, coalesce(outward, 0)) + IF(link_each_other, all_copies - copies, 0) AS links"
    return joined.filter("link_each_other OR outward IS NOT NULL").selectExpr(
        "node", link_count, "head AS parent"
    )


def _find_candidate_sides(bound: Fraction, members: DataFrame) -> DataFrame:
    """Find the sides a node could link to, bounding similarity by each side's minimum set size and union of columns."""
    entries = members.selectExpr(
        "block", "node", "size", "root", "side", "inline(arrays_zip(columns, weights))"
    )
    column_aggs = named_columns(
        sole_root="IF(min(root) = max(root), min(root), NULL)", least_size="min(size)"
    )
    side_columns = entries.groupBy(
        "block", "columns", *named_columns(other_side="side")
    ).agg(*column_aggs)
    cross_component = join_summary(entries, side_columns, ["block", "columns"]).filter(
        "NOT root <=> sole_root"
    )
    best_case_aggs = named_columns(
        overlap="sum(weights)", other_size="greatest(min(least_size), sum(weights))"
    )
    is_candidate = f"overlap * {bound.denominator} >= (size + other_size - overlap) * {bound.numerator}"
    candidates = (
        cross_component.groupBy("block", "node", "size", "other_side")
        .agg(*best_case_aggs)
        .filter(is_candidate)
    )
    return candidates.select("block", "node", "other_side")


def _make_overlap_comparator(
    bound: Fraction, rows: pa.Table
) -> Callable[[slice, slice], np.ndarray]:
    matrix = SparseRows.of(rows["columns"], rows["weights"])
    sizes = rows["size"].to_numpy()

    def are_similar(left: slice, right: slice) -> np.ndarray:
        overlap = matrix.product(left, right).astype(np.int64)
        return (
            overlap * bound.denominator
            >= (sizes[left, None] + sizes[right] - overlap) * bound.numerator
        )

    return are_similar
