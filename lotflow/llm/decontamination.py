"""Detect benchmark items in training documents, including edited or partly reworded copies.

An item's seeds are its n-grams that are rare across the benchmark. A document passage that contains
a seed is aligned word by word with that seed's item (Smith and Waterman, 1981), unless the two share
too few words for any alignment to qualify as a match. Instructions and question stems shared by many
items are boilerplate and are excluded from seeding and scoring. Frequencies are computed on the
benchmark only, so leaked copies can't mask each other, and a document's result never depends on the
rest of the corpus.

Items are broadcast to the tasks that scan the documents, so common phrases cause no text to be shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lotflow.functions.columns import with_columns, named_columns
from lotflow.llm.corpus import VALID_UTF8_TEXT, select_keyed_texts, exclude_by_row_key
from lotflow.llm.sieve import Sieve, probe_bloom_filter
from lotflow.llm.words import (
    Characters,
    Words,
    concat_ranges,
    build_alphanumeric_symbol_table,
    chunk_text_batches,
)
from lotflow.operators.joins import join_summary
from lotflow.sources.scratch import materialize, materialize_with_cleanup

# Alignment points for a matching word, and the penalty for a substitution, insertion or deletion.
_MATCH, _EDIT = 2, 1

# Every n-gram in the corpus probes the Bloom filter, so it is sized for a very low false positive rate.
_BLOOM_BITS_PER_SEED = 1024

# Documents are searched in spans of this many words. A passage is a span plus enough surrounding context.
_SPAN_WORDS = 256

# Approximate number of item words per task (84 MB). Larger benchmarks are partitioned, with one scan per partition.
_PART_WORDS = 2**22

_HASH_LIST_TYPE = pa.list_(pa.int64())

# An item with the hashes of its words, and of the n-gram and phrase starting at each word.
_ITEM_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "words": _HASH_LIST_TYPE,
        "ngrams": _HASH_LIST_TYPE,
        "phrases": _HASH_LIST_TYPE,
    }
)

# A segment's `words`, a mask of the scored ones (`count`) and its distinct `seeds`. A full match has `full_words` scored words.
_SEGMENT_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "words": _HASH_LIST_TYPE,
        "count": pa.list_(pa.bool_()),
        "seeds": _HASH_LIST_TYPE,
        "full_words": pa.int64(),
    }
)

_LEAK_TYPE = "struct<item_id: bigint, score: double, start: bigint, end: bigint>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that decide whether a passage matches a benchmark item.

    The score is the alignment's points divided by those of a verbatim copy. The default `min_score` is
    met by half of an item, or by a whole item with every third word replaced. Points equivalent to
    `run_words` matching words suffice regardless of the score, so an excerpt of a long item matches. A
    match also needs points equivalent to `min_words` matching words, so shorter items only match
    verbatim. Items longer than `segment_words` are split into segments of that length with 50% overlap.

    A match is detected only if it contains a seed: `seed_words` consecutive words that occur in at most
    `rare_items` distinct items. Words in a phrase of `phrase_words` words that occurs in at least
    `boilerplate_items` items are not scored. An item made up entirely of common text falls back to its
    rarest words and seeds, and one with fewer than `min_words` non-boilerplate words also scores the
    nearest boilerplate words.
    """

    min_score: float = 0.5
    min_words: int = 8
    seed_words: int = 3
    segment_words: int = 128
    run_words: int = 20
    rare_items: int = 16
    phrase_words: int = 5
    boilerplate_items: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.min_score <= 1 or not 1 <= self.seed_words < self.segment_words:
            raise ValueError(
                "min_score must be above 0 and at most 1, and seed_words from 1 to below segment_words"
            )
        if (
            min(
                self.run_words,
                self.rare_items,
                self.phrase_words,
                self.boilerplate_items - 1,
            )
            < 1
        ):
            raise ValueError(
                "run_words, rare_items and phrase_words must be at least 1, and boilerplate_items 2"
            )

    def least_points(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum points for a match, given each segment's number of scored words."""
        score_points = np.ceil(np.round(self.min_score * _MATCH * sizes, 9)).astype(
            np.int64
        )
        return np.maximum(
            np.minimum(score_points, _MATCH * self.run_words),
            _MATCH * np.minimum(sizes, self.min_words),
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search each document (`doc_id`, `text`) for the items (`item_id`, `text`) in `benchmark`.

    Returns one row per input row with its `doc_id`, a `contaminated` flag and an array of `leaks`. Each
    leak has an `item_id` and the `score`, `start` and `end` (zero-based code points, end exclusive) of
    that item's best match, with ties going to the earliest. Leaks are sorted by descending score, then
    by id. Case and punctuation are ignored, and texts are never truncated.

    Null or empty texts are uncontaminated, and items shorter than a seed never match. Duplicate rows
    each get the result. Items that share an id, or have a null id, are treated as one item. An empty
    benchmark leaves all documents uncontaminated, and empty `docs` gives no rows. Other columns in
    either table are ignored regardless of their names.
    """
    joined = (
        select_keyed_texts(docs)
        .select("row_key")
        .join(_find_leaks_by_row(docs, benchmark, matching), "row_key", "left")
    )
    return joined.selectExpr(
        "row_key.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `find_leaks` flags as contaminated, preserving all columns."""
    return exclude_by_row_key(docs, _find_leaks_by_row(docs, benchmark, matching))


def find_local_alignment(
    item: np.ndarray,
    passage: np.ndarray,
    wanted: int = 0,
    is_scored: np.ndarray | int = 1,
) -> tuple[int, int, int]:
    """Return the points of the best local alignment of two word sequences, and its start and stop in `passage`.

    Only item words flagged in `is_scored` affect the points. The dynamic programming table is filled row
    by row. Each cell encodes its points times `scale` plus its alignment's start column, so a single
    maximum propagates both and no traceback is needed. Returns an empty alignment early if the shared
    words cannot reach `wanted` points in any order.
    """
    is_equal = item[:, None] == passage
    optimistic_points = np.cumsum(
        np.append(0, np.where(is_equal.any(axis=1), _MATCH, -_EDIT) * is_scored)
    )
    if (optimistic_points - np.minimum.accumulate(optimistic_points)).max() < wanted:
        return 0, 0, 0
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    weights = np.full(len(item), scale) * is_scored
    gap_costs = initial_row * (_EDIT * scale)
    row, best = initial_row, initial_row.copy()
    for gains, weight in zip(
        np.where(is_equal, _MATCH, -_EDIT) * weights[:, None],
        weights.tolist(),
        strict=True,
    ):
        prev_row = row
        row = np.maximum(initial_row, row - _EDIT * weight)
        np.maximum(row[1:], prev_row[:-1] + gains, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best, row, out=best)
    stop = int(np.argmax(best // scale))
    return *divmod(int(best[stop]), scale), stop


@dataclass(frozen=True)
class _Index:
    """Inverted index from sorted `seeds` to their segments (`holders`). Segment i starts at `bounds[i]` in
    `words`, and a match for it needs `wanted[i]` points and spans at most `reach[i]` words.
    """

    item_ids: pa.Array
    words: np.ndarray
    count: np.ndarray
    bounds: np.ndarray
    full_points: np.ndarray
    wanted: np.ndarray
    reach: np.ndarray
    seeds: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, segments: pa.Table, matching: MatchConfig) -> "_Index":
        """Build the index from the output of `_build_segments`."""
        words, is_scored, seeds = (
            pc.list_flatten(segments[name]).to_numpy()
            for name in ("words", "count", "seeds")
        )
        sizes, seed_counts = (
            pc.list_value_length(segments[name]).to_numpy()
            for name in ("words", "seeds")
        )
        full_words = segments["full_words"].to_numpy()
        order = np.argsort(seeds)
        min_points = matching.least_points(full_words)
        return cls(
            item_ids=segments["item_id"].combine_chunks(),
            words=words.view(np.uint64),
            count=is_scored,
            bounds=np.append(0, np.cumsum(sizes)),
            full_points=_MATCH * full_words,
            wanted=min_points,
            # The minimum points limit how many insertions a match can contain.
            reach=sizes + (_MATCH * full_words - min_points) // _EDIT,
            seeds=seeds[order],
            holders=np.repeat(np.arange(len(sizes), dtype=np.int32), seed_counts)[
                order
            ],
        )

    def copies(
        self, text: np.ndarray, positions: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (segment, points, start, stop) for each segment's best match around `seeds` at ascending `positions`."""
        starts = self.seeds.searchsorted(seeds)
        stops = self.seeds.searchsorted(seeds, "right")
        runs = set(zip(starts.tolist(), stops.tolist(), strict=True))
        entries = np.concatenate([np.arange(*run) for run in runs])
        if not len(entries):
            return
        segments = self.holders[entries]
        passage = text[_context_slice(positions, self.reach[segments].max())]
        for segment in self._hopeful(np.unique(segments), passage):
            window = _context_slice(
                positions[np.isin(seeds, self.seeds[entries[segments == segment]])],
                self.reach[segment],
            )
            word_slice = slice(self.bounds[segment], self.bounds[segment + 1])
            min_points = self.wanted[segment]
            points, start, stop = find_local_alignment(
                self.words[word_slice], text[window], min_points, self.count[word_slice]
            )
            if points >= min_points:
                yield segment, points, window.start + start, window.start + stop

    def _hopeful(self, segments: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Return the candidate segments that would reach their minimum points if all words shared with `passage` aligned."""
        sizes = self.bounds[segments + 1] - self.bounds[segments]
        positions = np.repeat(self.bounds[segments], sizes) + concat_ranges(sizes)
        sorted_words = np.sort(passage)
        in_passage = (
            sorted_words.take(
                sorted_words.searchsorted(self.words[positions]), mode="clip"
            )
            == self.words[positions]
        )
        shared_counts = np.add.reduceat(
            in_passage & self.count[positions], sizes.cumsum() - sizes
        )
        return segments[_MATCH * shared_counts >= self.wanted[segments]]


def _context_slice(positions: np.ndarray, margin: int) -> slice:
    return slice(max(0, positions[0] - margin), positions[-1] + margin)


def _find_leaks_by_row(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Materialize the `leaks` of each contaminated `row_key`."""
    texts = select_keyed_texts(docs)

    def build_leaks() -> DataFrame:
        segments = _build_segments(benchmark, matching)
        num_partitions = math.ceil(
            segments.selectExpr("coalesce(sum(size(words)), 1)").first()[0]
            / _PART_WORDS
        )
        partitions = (
            segments.where(f"pmod(xxhash64(item_id, words), {num_partitions}) = {i}")
            for i in range(num_partitions)
        )
        matches = reduce(
            DataFrame.union,
            (
                _find_segment_matches(texts, partition, matching)
                for partition in partitions
            ),
        )
        best_match = "min(struct(-score AS rank, item_id, start, end))"
        per_item = matches.groupBy("row_key", "item_id").agg(
            *named_columns(best=best_match)
        )
        sorted_leaks = "transform(array_sort(collect_list(best)), b -> struct(b.item_id, -b.rank, b.start, b.end))"
        return per_item.groupBy("row_key").agg(
            *named_columns(leaks=f"CAST({sorted_leaks} AS array<{_LEAK_TYPE}>)")
        )

    return materialize_with_cleanup(docs.sparkSession, build_leaks)


def _build_segments(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Materialize `_SEGMENT_SCHEMA` rows. Items with identical words count once in n-gram and phrase frequencies."""
    texts = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{VALID_UTF8_TEXT} AS text"
    ).distinct()
    hashed = texts.mapInArrow(
        partial(_hash_items, matching), from_arrow_schema(_ITEM_SCHEMA)
    )
    items = materialize(with_columns(hashed, content="xxhash64(words)"))
    item_hashes = items.selectExpr(
        "content", "explode(ngrams || phrases) AS hash"
    ).distinct()
    min_freq = min(matching.rare_items + 1, matching.boilerplate_items)
    common_hashes = join_summary(
        item_hashes,
        item_hashes.groupBy("hash").count().where(f"count >= {min_freq}"),
        ["hash"],
    )
    common_by_content = common_hashes.groupBy("content").agg(
        *named_columns(common="collect_list(struct(hash, count))")
    )
    items_with_freqs = join_summary(items, common_by_content, ["content"], "left")
    return materialize(
        items_with_freqs.mapInArrow(
            partial(_segment_items, matching), from_arrow_schema(_SEGMENT_SCHEMA)
        )
    )


def _find_segment_matches(
    texts: DataFrame, segments: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Materialize the matches for `segments`: `row_key`, `item_id`, `score`, and the text offsets `start` and `end`."""
    sieve = Sieve.of(
        segments.selectExpr("explode(seeds) AS seed"), "seed", _BLOOM_BITS_PER_SEED
    ).for_tasks()
    # Broadcast only the arrays: a pickled object references its class, which workers without this package can't import.
    index = texts.sparkSession.sparkContext.broadcast(
        vars(_Index.of(segments.toArrow(), matching))
    )
    schema = f"{texts.select('row_key').schema.toDDL()}, item_id bigint, score double, start bigint, end bigint"
    try:
        return materialize(
            texts.mapInArrow(
                partial(_search_batches, sieve, index, matching.seed_words), schema
            )
        )
    finally:
        sieve.destroy()
        index.destroy()


def _filter_ngrams(
    words: Words, n: int, sieve: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the n-grams that pass the Bloom filter."""
    hashes, is_complete = words.ngrams(n)
    positions = probe_bloom_filter(sieve, hashes.view(np.int64))
    positions = positions[is_complete[positions]]
    return positions, hashes[positions].view(np.int64)


def _hash_items(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_alphanumeric_symbol_table()
    lengths = {"ngrams": matching.seed_words, "phrases": matching.phrase_words}
    for chunk in chunk_text_batches(batches):
        words = Characters.of(chunk["text"]).words(symbol_table)
        columns = {
            "words": pa.ListArray.from_arrays(words.bounds, words.hashes.view(np.int64))
        }
        for name, n in lengths.items():
            hashes, is_complete = words.ngrams(n)
            offsets = np.flatnonzero(is_complete).searchsorted(words.bounds)
            columns[name] = pa.ListArray.from_arrays(
                offsets, hashes[is_complete].view(np.int64)
            )
        yield pa.record_batch({"item_id": chunk["item_id"]} | columns).filter(
            words.sizes >= matching.seed_words
        )


def _segment_items(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                segment
                for item in batch.to_pylist()
                for segment in _segment_item(matching, item)
            ],
            _SEGMENT_SCHEMA,
        )


def _segment_item(matching: MatchConfig, item: dict) -> Iterator[dict]:
    """Split an item into overlapping segments and yield those that contain a seed."""
    size = len(item["words"])
    max_words = matching.segment_words
    ngrams = np.array(item["ngrams"])
    is_scored, is_seed = _select_scored_words_and_seeds(matching, item)
    windows = [
        slice(start, start + max_words)
        for start in [
            *range(0, size - max_words, max_words // 2),
            max(0, size - max_words),
        ]
    ]
    item_fields = {
        "item_id": item["item_id"],
        "full_words": max(is_scored[window].sum() for window in windows),
    }
    for window in windows:
        ngram_slice = slice(window.start, window.stop - matching.seed_words + 1)
        if len(seeds := np.unique(ngrams[ngram_slice][is_seed[ngram_slice]])):
            yield item_fields | {
                "words": item["words"][window],
                "count": is_scored[window],
                "seeds": seeds,
            }


def _select_scored_words_and_seeds(
    matching: MatchConfig, item: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of an item's scored words and seed n-grams."""
    freq_by_hash = {entry["hash"]: entry["count"] for entry in item["common"] or ()}
    ngram_freqs, phrase_freqs = (
        [freq_by_hash.get(key, 1) for key in item[name]]
        for name in ("ngrams", "phrases")
    )
    # Each word takes the frequency of the most frequent phrase that contains it.
    word_freqs = np.ones(len(item["words"]))
    for offset in range(matching.phrase_words):
        covered = word_freqs[offset : offset + len(phrase_freqs)]
        np.maximum(covered, phrase_freqs, out=covered)
    relative_cutoff = 2 * word_freqs.min()
    rare_positions = np.flatnonzero(
        word_freqs < max(matching.boilerplate_items, relative_cutoff)
    )
    positions = np.arange(len(word_freqs))
    distances = abs(
        rare_positions.take(
            rare_positions.searchsorted(positions) - [[0], [1]], mode="clip"
        )
        - positions
    ).min(axis=0)
    is_scored = np.isin(
        positions,
        distances.argsort(kind="stable")[
            : max(len(rare_positions), matching.min_words)
        ],
    )
    ngram_freqs = np.where(
        np.convolve(is_scored, np.ones(matching.seed_words), "valid"),
        ngram_freqs,
        np.inf,
    )
    return is_scored, ngram_freqs <= max(
        matching.rare_items, relative_cutoff, ngram_freqs.min()
    )


def _search_batches(
    sieve: Broadcast, items: Broadcast, n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    symbol_table = build_alphanumeric_symbol_table()
    index = _Index(**items.value)
    for chunk in chunk_text_batches(batches):
        characters = Characters.of(chunk["text"])
        words = characters.words(symbol_table)
        positions, seeds = _filter_ngrams(words, n, sieve.value)
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        doc_positions = positions - words.bounds[doc_indices]
        span_bounds = np.flatnonzero(
            np.diff(positions - doc_positions % _SPAN_WORDS, prepend=-1, append=-2)
        )
        texts = np.split(words.hashes, words.bounds[1:-1])
        matches = [
            (doc_indices[start], *match)
            for start, stop in pairwise(span_bounds)
            for match in index.copies(
                texts[doc_indices[start]], doc_positions[start:stop], seeds[start:stop]
            )
        ]
        rows, segments, points, starts, stops = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        word_offsets = words.bounds[rows]
        char_offsets = characters.bounds[rows]
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(rows),
                "item_id": index.item_ids.take(segments),
                "score": points / index.full_points[segments],
                "start": words.starts[word_offsets + starts] - char_offsets,
                "end": words.ends[word_offsets + stops - 1] - char_offsets,
            }
        )
