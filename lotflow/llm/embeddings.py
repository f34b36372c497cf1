"""Find near-duplicate embeddings with spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their cosine similarity exceeds a cutoff. Similar
vectors often pass the same filter, while dissimilar ones rarely do. The directions form a random
product code: all concatenations of one short codeword per subvector. The filters that a vector passes
are enumerated one subvector at a time, so the cost scales with the number of results rather than the
size of the code. Vectors are joined on their filters, and every candidate pair is verified.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns
from lotflow.functions.parsing import is_finite
from lotflow.llm.links import (
    TILE_ROWS,
    group_exact_duplicates,
    label_rows,
    link_in_blocks,
)
from lotflow.llm.postings import (
    POSTING_BATCH_SCHEMA,
    bucket_count,
    pack_postings,
    find_shared_pairs,
)
from lotflow.llm.words import concat_ranges, mix_hash64
from lotflow.operators.joins import join_summary
from lotflow.sources.scratch import materialize, materialize_with_cleanup

# Shorter vectors are padded to this width. In fewer dimensions, a selective cap is too narrow to hold both vectors of a pair.
_MIN_WIDTH = 64

# Average number of filters a vector passes per code, and the maximum codewords per subvector. Filters that share a
# codeword find the same pairs, so many small codes with few subvectors minimize the total number of filters.
_FILTERS_PER_CODE, _MOST_CODEWORDS = 3, 2048

# Caps are sized so that each is expected to contain this many unrelated vectors.
_FALSE_POSITIVES_PER_CAP = 0.05

# Number of pairs sampled to estimate a code's collision probability, and the decoding batch size.
_TRIAL_PAIRS, _DECODED_AT_ONCE = 2000, 256

# Caps are widened until pairs at the threshold collide with at least this probability.
_MIN_COLLISION_PROBABILITY = 0.1


@dataclass(frozen=True)
class ProductCode:
    """Filters over rotated unit vectors, defined by per-subvector `codebooks` and a minimum cosine similarity, `level`."""

    signs: np.ndarray
    order: np.ndarray
    codebooks: np.ndarray
    level: float

    @classmethod
    def draw(cls, dimension: int, cap_share: float, seed: int) -> "ProductCode":
        """Sample a random code whose filters each cover a fraction `cap_share` of the sphere."""
        rng = np.random.default_rng([seed, dimension])
        code_size = _FILTERS_PER_CODE / cap_share
        num_subvectors = max(2, math.ceil(math.log(code_size, _MOST_CODEWORDS)))
        subvector_width = math.ceil(max(dimension, _MIN_WIDTH) / num_subvectors)
        codebooks = rng.normal(
            size=(
                num_subvectors,
                subvector_width,
                math.ceil(code_size ** (1 / num_subvectors)),
            )
        )
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(
            num_subvectors
        )
        width = num_subvectors * subvector_width
        levels = np.linspace(1, -1, 20_001)
        tail_mass = np.cumsum((1 - levels**2) ** ((width - 3) / 2))
        level = float(levels[np.searchsorted(tail_mass, cap_share * tail_mass[-1])])
        return cls(
            rng.choice([-1.0, 1.0], width),
            rng.permutation(width),
            codebooks.astype(np.float32),
            level,
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Spread each vector's norm evenly across its subvectors using random sign flips and a Hartley transform."""
        spectrum = np.fft.fft(
            vectors * self.signs[: vectors.shape[1]], len(self.signs), norm="ortho"
        )
        return (spectrum.real - spectrum.imag)[:, self.order].astype(np.float32)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all filters that each unit vector passes, as parallel arrays of row indices and filter ids.

        For each subvector, shortlist the codewords that can reach `level` given the best scores of all other
        subvectors. A partial combination is extended only if the remaining subvectors can still bring it to `level`.
        """
        num_subvectors, _, num_codewords = self.codebooks.shape
        scores = (
            self.rotate(vectors)
            .reshape(len(vectors), num_subvectors, -1)
            .transpose(1, 0, 2)
            @ self.codebooks
        )
        max_scores = scores.max(axis=2)
        rows = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        slack = max_scores.sum(axis=0) - self.level
        for score, max_score, min_score in zip(
            scores, max_scores, max_scores - slack, strict=True
        ):
            candidate_rows, codewords = np.divmod(
                np.flatnonzero(score >= min_score[:, None]), num_codewords
            )
            losses = max_score[candidate_rows] - score[candidate_rows, codewords]
            counts = np.bincount(candidate_rows, minlength=len(vectors))[rows]
            path = np.repeat(np.arange(len(rows)), counts)
            choice = np.searchsorted(candidate_rows, rows)[path] + concat_ranges(counts)
            is_feasible = losses[choice] <= slack[path]
            path = path[is_feasible]
            choice = choice[is_feasible]
            rows = rows[path]
            filter_ids = filter_ids[path] * num_codewords + codewords[choice]
            slack = slack[path] - losses[choice]
        return rows, filter_ids


def plan_filters(
    num_vectors: int, threshold: float, recall: float
) -> tuple[float, int]:
    """Return the fraction of the sphere per cap and the number of codes needed to reach `recall` at `threshold`.

    Codes are random, so all pairs at the threshold have the same collision probability, which can be
    estimated from random pairs. The estimate is reduced by three standard errors so that `recall` is a lower bound.
    """
    anchors, noise = np.random.default_rng(0).normal(size=(2, _TRIAL_PAIRS, _MIN_WIDTH))
    anchors = _l2_normalise(anchors)
    neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * _l2_normalise(
        noise - anchors * (anchors * noise).sum(axis=1)[:, None]
    )
    cap_share = _FALSE_POSITIVES_PER_CAP / max(1, num_vectors)
    while True:
        code = ProductCode.draw(_MIN_WIDTH, cap_share, 0)
        filter_keys = (
            filter_ids * _TRIAL_PAIRS + rows
            for rows, filter_ids in map(code.decode, (anchors, neighbours))
        )
        collision_prob = len(np.unique(np.intersect1d(*filter_keys) % _TRIAL_PAIRS)) / (
            _TRIAL_PAIRS + 1
        )
        collision_prob -= 3 * math.sqrt(
            collision_prob * (1 - collision_prob) / _TRIAL_PAIRS
        )
        if collision_prob >= _MIN_COLLISION_PROBABILITY:
            return cap_share, math.ceil(
                math.log(1 - recall) / math.log(1 - collision_prob)
            )
        cap_share *= 4


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and a cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the minimum id in its connected component) and `kept` (whether that id is its own).
    Similarities are computed in double precision, and pairs below the threshold are never linked. A pair
    at the threshold is found with probability `recall`, closer pairs with higher probability, and
    identical vectors always.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions are never linked. Repeated rows are treated as
    exact duplicates, rows with a null or duplicate id are matched on their own vector, and an empty
    table gives no rows. Other columns are ignored regardless of their names.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    spark = embeddings.sparkSession
    is_valid = f"label IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> {is_finite('x')})"
    content_hash = "struct(xxhash64(label, embedding) AS high, xxhash64(size(embedding), embedding, label) AS low)"
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS id",
        f"IF({is_valid}, {content_hash}, NULL) AS content",
        "xxhash64(label, size(embedding)) AS space",
        "embedding",
    )

    def build_labels() -> DataFrame:
        exact_groups = group_exact_duplicates(rows, "space", "embedding")
        vectors = exact_groups.select("node", "copies", "space", "embedding")
        nodes = materialize(
            vectors.join(_assign_blocks(vectors, threshold, recall), "node")
        )
        links = link_in_blocks(
            nodes,
            partial(_make_cosine_comparator, threshold),
            "size(embedding)",
            tile_rows,
        )
        labels = label_rows(rows.select("id", "content"), exact_groups, links)
        return labels.selectExpr("id AS vec_id", "n_links", "component_id")

    return with_columns(
        materialize_with_cleanup(spark, build_labels), kept="vec_id <=> component_id"
    )


def _assign_blocks(vectors: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Assign `blocks` to each `node` that shares a filter with another node.

    Filters with the same minimum node are merged into one block, so a group of near duplicates spans only a few blocks.
    """
    space_sizes = vectors.groupBy("space").count()
    max_size, total_size = space_sizes.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    cap_share, code_count = plan_filters(max_size, threshold, recall)
    buckets = bucket_count(
        vectors.sparkSession, total_size * code_count * _FILTERS_PER_CODE
    )
    postings = vectors.mapInArrow(
        partial(_assign_filters, cap_share, code_count, buckets), POSTING_BATCH_SCHEMA
    )
    collisions = materialize(find_shared_pairs(postings))
    assignments = join_summary(
        collisions,
        collisions.groupBy("key").agg(*named_columns(block="min(node)")),
        ["key"],
    )
    return assignments.groupBy("node").agg(
        *named_columns(blocks="array_sort(collect_set(block))")
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision, avoiding intermediate overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, _l2_normalise(
            pc.list_flatten(embeddings.take(rows)).to_numpy().reshape(-1, dimension)
        )


def _assign_filters(
    cap_share: float, code_count: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        nodes = batch["node"].to_numpy()
        spaces = batch["space"].to_numpy().view(np.uint64)
        matches = []
        for rows, vectors in _group_by_dimension(batch["embedding"]):
            for seed in range(code_count):
                code = ProductCode.draw(vectors.shape[1], cap_share, seed)
                for start in range(0, len(rows), _DECODED_AT_ONCE):
                    matched_rows, filter_ids = code.decode(
                        vectors[start : start + _DECODED_AT_ONCE]
                    )
                    matches.append(
                        (rows[start + matched_rows], filter_ids * code_count + seed)
                    )
        matched_rows, filter_keys = np.concatenate(matches, axis=1)
        yield pack_postings(
            nodes[matched_rows],
            mix_hash64(filter_keys.view(np.uint64) ^ spaces[matched_rows]),
            buckets,
        )


def _make_cosine_comparator(
    threshold: float, rows: pa.Table
) -> Callable[[slice, slice], np.ndarray]:
    spaces = rows["space"].to_numpy()
    vectors = np.zeros(
        (len(rows), pc.max(pc.list_value_length(rows["embedding"])).as_py())
    )
    for indices, unit_vectors in _group_by_dimension(rows["embedding"]):
        vectors[indices, : unit_vectors.shape[1]] = unit_vectors

    def are_similar(left: slice, right: slice) -> np.ndarray:
        return (vectors[left] @ vectors[right].T >= threshold) & (
            spaces[left, None] == spaces[right]
        )

    return are_similar
