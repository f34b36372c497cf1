"""Exact top-k BM25 search using Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., 2011).

Within a shard, a query's posting lists are processed in descending order of maximum score contribution.
Lists are *essential*, and fully decoded, until the combined upper bound of the remaining lists falls below
the k-th best score. Only documents in essential lists become candidates. The block maxima of the
non-essential lists prune most candidates before decompression, and only blocks that may contain a
remaining candidate are decoded.

Each task carries its per-query top-k results across shards, so thresholds never decrease. Only the
posting lists of query terms are shuffled, by shard, and each task emits at most k rows per query for
the final merge.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.kernels.batches import group_slices, rebatch_by_group
from lotflow.llm.corpus import VALID_UTF8_TEXT
from lotflow.llm.search_index import PostingList, split_terms
from lotflow.llm.words import chunk_text_batches
from lotflow.session import task_count
from lotflow.sources.scratch import materialize

# Approximate limit on query terms held by a task. Larger query sets are split into chunks, with one index scan each.
_PART_TERMS = 2**18

_HIT_SCHEMA = pa.schema(dict.fromkeys(["query", "doc_id", "score"], pa.int64()))


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the top `k` documents for each query (`item_id`, `text`) in a persisted `build_index` result.

    Returns `item_id`, 1-based `rank`, `doc_id` and `score`. The score is the sum of impact times weight
    over the query's terms, including repeats. A term's weight is floor(1000 ln((2N + 2) / (2df + 1))),
    where N is the document count and df the document frequency. Only positive scores are returned.
    Ties are broken by ascending id, with nulls last.

    Null or empty queries return no hits, and long queries are not truncated. Duplicate query rows are
    deduplicated; distinct queries with the same or a null id are ranked separately. Other columns are
    ignored regardless of name. An empty index or query set returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    texts = queries.selectExpr(
        "bigint(item_id) AS item_id", f"{VALID_UTF8_TEXT} AS text"
    ).distinct()
    parsed = texts.mapInArrow(_parse_queries, "item_id bigint, terms array<string>")
    keyed_queries = materialize(
        with_columns(parsed, query="monotonically_increasing_id()")
    )
    terms = materialize(
        keyed_queries.selectExpr("query", "explode(terms) AS term")
        .groupBy("query", "term")
        .count()
    )
    weighted_terms = materialize(_weight_query_terms(terms, index))
    num_chunks = max(1, math.ceil(weighted_terms.count() / _PART_TERMS))
    chunks = (
        weighted_terms.where(f"pmod(xxhash64(query), {num_chunks}) = {chunk_id}")
        for chunk_id in range(num_chunks)
    )
    hits = union_all(_top_k_per_partition(index, chunk, k) for chunk in chunks)
    ranked = with_columns(
        hits,
        rank="row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST)",
    )
    return (
        ranked.where(f"rank <= {k}")
        .join(keyed_queries, "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def top_k_documents(
    weighted_lists: Iterable[tuple[int, PostingList]],
    num_docs: int,
    k: int,
    prior_scores: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Score a shard against weighted posting lists and return up to `k` documents and their scores, best first.

    Documents that cannot reach the k-th best score, including `prior_scores` from other shards, are pruned.
    """
    pending_lists = sorted(
        weighted_lists, key=lambda entry: entry[0] * entry[1].best_impact
    )
    remaining_bound = sum(
        weight * postings.best_impact for weight, postings in pending_lists
    )
    scores, prior_scores = np.zeros(num_docs, np.int64), np.array(
        [*prior_scores, *[1] * k], np.int64
    )

    def kth_best_score(lower_bounds: np.ndarray) -> int:
        return int(np.partition(np.concatenate([prior_scores, lower_bounds]), -k)[-k])

    threshold = kth_best_score(scores[:0])
    while remaining_bound >= threshold:
        weight, postings = pending_lists.pop()
        documents, impacts = postings.read()
        scores[documents] += weight * impacts
        remaining_bound -= weight * postings.best_impact
        threshold = kth_best_score(scores[scores >= threshold])

    candidates = (scores >= threshold - remaining_bound).nonzero()[0]
    block_max_sums = np.zeros(len(candidates), np.int64)
    for weight, postings in pending_lists if len(candidates) else ():
        block_max_sums += weight * postings.best_impacts[postings.blocks_of(candidates)]
    while True:
        is_competitive = scores[candidates] + block_max_sums >= threshold
        candidates = candidates[is_competitive]
        block_max_sums = block_max_sums[is_competitive]
        if not pending_lists or not len(candidates):
            top_docs = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            return top_docs, scores[top_docs]
        weight, postings = pending_lists.pop()
        blocks = postings.blocks_of(candidates)
        documents, impacts = postings.read(blocks)
        scores[documents] += weight * impacts
        block_max_sums -= weight * postings.best_impacts[blocks]
        threshold = max(threshold, kth_best_score(scores[candidates]))


def _parse_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        yield pa.record_batch(
            {"item_id": batch["item_id"], "terms": split_terms(batch["text"])}
        )


def _weight_query_terms(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Compute `weight` (IDF times query term frequency) per `query` and `term`, keeping only positive weights."""
    num_docs = (
        index.where("term IS NULL")
        .selectExpr("coalesce(sum(size(doc_ids)), 0)")
        .first()[0]
    )
    idf = f"floor(1000 * ln({2 * num_docs + 2}D / (2 * sum(holders) + 1)))"
    weights = (
        index.join(terms, "term", "semi")
        .groupBy("term")
        .agg(*named_columns(weight=idf))
    )
    return (
        terms.join(weights, "term")
        .selectExpr("query", "term", "count * weight AS weight")
        .where("weight > 0")
    )


def _top_k_per_partition(
    index: DataFrame, weighted_terms: DataFrame, k: int
) -> DataFrame:
    """Materialize each partition's top-k hits for one chunk of queries, as `_HIT_SCHEMA` rows."""
    spark, queries = index.sparkSession, {}
    for query, term, weight in weighted_terms.collect():
        queries.setdefault(query, []).append((term, weight))
    broadcast_queries = spark.sparkContext.broadcast(queries)
    filtered_index = index.where("term IS NULL").unionByName(
        index.join(weighted_terms, "term", "semi")
    )
    shards = filtered_index.repartition(
        task_count(spark), "shard"
    ).sortWithinPartitions("shard", "term")
    try:
        return materialize(
            shards.mapInArrow(
                partial(_search_shards, broadcast_queries, k),
                from_arrow_schema(_HIT_SCHEMA),
            )
        )
    finally:
        broadcast_queries.destroy()


def _search_shards(
    queries: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard, keeping a per-query heap of (score, doc_id) pairs, best first.

    The first row of each shard must be its document metadata row.
    """
    heaps: dict[int, list[tuple[int, int | None]]] = {}
    for shard in (
        batch[span]
        for batch in rebatch_by_group(batches, ["shard"])
        for span in group_slices(batch, ["shard"])
    ):
        doc_ids, norms = (
            shard["doc_ids"][0].as_py(),
            shard["norms"][0].values.to_numpy(),
        )
        term_rows = shard[1:].select(["term", "blocks", "postings"]).to_pylist()
        postings = {
            row["term"]: PostingList(row["blocks"], row["postings"], norms)
            for row in term_rows
        }
        for query, terms in queries.value.items():
            heap, weighted_lists = heaps.get(query, []), [
                (weight, postings[term]) for term, weight in terms if term in postings
            ]
            documents, scores = top_k_documents(
                weighted_lists, len(norms), k, [score for score, _ in heap]
            )
            shard_hits = zip(
                scores.tolist(),
                (doc_ids[document] for document in documents),
                strict=True,
            )
            heaps[query] = heapq.nsmallest(
                k, [*heap, *shard_hits], lambda hit: (-hit[0], hit[1] is None, hit[1])
            )
    hits = [
        {"query": query, "doc_id": doc_id, "score": score}
        for query in heaps
        for score, doc_id in heaps[query]
    ]
    yield pa.RecordBatch.from_pylist(hits, _HIT_SCHEMA)
