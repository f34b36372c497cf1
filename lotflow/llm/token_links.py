"""Token co-occurrence statistics between two vocabularies, computed from aligned texts.

Two tokens are *linked* if they end at the same byte, as the last A and B tokens of every alignment group do.
The link counts map one vocabulary onto the other. One token in a linked pair is a suffix of the
other, so the number of distinct pairs is bounded by the vocabularies, regardless of corpus size.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lotflow.functions.columns import with_columns, named_columns
from lotflow.operators.joins import join_summary
from lotflow.session import task_count
from lotflow.sources.scratch import materialize

# A pair packs an A id and a B id into one integer, with the B id in this many low bits.
_ID_BITS = 32

_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_a", "n_b", "n_groups"], pa.int64())
    | {
        "groups_sha256": pa.utf8(),
        "pairs": pa.list_(pa.int64()),
        "repeats": pa.list_(pa.int64()),
    }
)
_ARRAY_COLUMNS = ("a_ids", "b_ids", "a_ends", "b_ends")
_SUMMARIES_PER_BATCH = 256


def summarise_alignments(runs_df: DataFrame) -> DataFrame:
    """Aggregate `align_tokens` output to one row per text: `doc_id`, token counts `n_a` and `n_b`, `n_groups` and links.

    Links are stored as distinct `pairs` with their counts in `repeats`. `groups_sha256` is the digest of the
    groups serialised as `a1,a2|b1;a3|b2,b3`, or is empty if the text has no tokens. The runs of a long text
    are streamed through one task in order, so the whole text is never held in memory.
    """
    long_df = runs_df.where("text_id IS NOT NULL").repartition(
        task_count(runs_df.sparkSession), "text_id"
    )
    short_df = runs_df.where("text_id IS NULL")
    sorted_long_df = long_df.sortWithinPartitions("text_id", "start")
    return short_df.union(sorted_long_df).mapInArrow(
        _summarise_batches, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def count_links(summaries_df: DataFrame) -> DataFrame:
    """Return each linked `pair` with its `a_id`, `b_id`, total `count` across all texts, and an `is_best` flag.

    `is_best` is true for the pair with the highest count for its B id, including all ties.
    """
    counts_df = (
        _explode_links(summaries_df)
        .groupBy("pair")
        .agg(*named_columns(count="sum(repeats)"))
    )
    unpacked_df = with_columns(
        counts_df,
        a_id=f"int(shiftright(pair, {_ID_BITS}))",
        b_id=f"int(pair % {2**_ID_BITS})",
    )
    return with_columns(
        unpacked_df, is_best="count = max(count) OVER (PARTITION BY b_id)"
    )


def score_links(summaries_df: DataFrame) -> DataFrame:
    """Replace each summary's links with `n_links`, `n_best` (links flagged `is_best`) and `count_sum` (summed counts).

    The counts come from `count_links` over all summaries, including duplicates. A text
    without tokens gets zeros, and empty input produces no rows.
    """
    keyed_df = materialize(
        with_columns(summaries_df, summary_id="monotonically_increasing_id()")
    )
    links_df = join_summary(_explode_links(keyed_df), count_links(keyed_df), ["pair"])
    metrics = {
        "n_links": "repeats",
        "n_best": "IF(is_best, repeats, 0)",
        "count_sum": "repeats * count",
    }
    totals_df = links_df.groupBy("summary_id").agg(
        *named_columns(**{name: f"sum({expr})" for name, expr in metrics.items()})
    )
    return keyed_df.join(totals_df, "summary_id", "left").selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics),
        "groups_sha256",
    )


def _explode_links(summaries_df: DataFrame) -> DataFrame:
    return summaries_df.selectExpr(
        "* EXCEPT (pairs, repeats)",
        "inline(arrays_zip(pairs, repeats)) AS (pair, repeats)",
    )


def _summarise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_runs() -> Iterator[tuple[tuple, list[np.ndarray]]]:
        for batch in batches:
            keys = zip(
                batch["doc_id"].to_pylist(), batch["text_id"].to_pylist(), strict=True
            )
            for (doc_id, text_id), *arrays in zip(
                keys, *(batch[name] for name in _ARRAY_COLUMNS), strict=True
            ):
                yield (doc_id, object() if text_id is None else text_id), [
                    array.values.to_numpy() for array in arrays
                ]

    get_decimal_lookup = cache(_build_decimal_lookup)
    runs_by_text = groupby(iter_runs(), lambda run: run[0])
    summaries = (
        _summarise_document(doc_id, (arrays for _, arrays in runs), get_decimal_lookup)
        for (doc_id, _), runs in runs_by_text
    )
    for summary_batch in batched(summaries, _SUMMARIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(summary_batch, _SUMMARY_SCHEMA)


def _summarise_document(
    doc_id: int | None,
    runs: Iterable[list[np.ndarray]],
    get_decimal_lookup: Callable[[int], pa.Array],
) -> dict:
    digest = hashlib.sha256()
    totals = Counter(n_a=0, n_b=0, n_groups=0)
    link_counts = Counter()
    for a_ids, b_ids, a_ends, b_ends in (run for run in runs if len(run[0])):
        digest.update(b";" if link_counts else b"")
        digest.update(
            _serialise_groups(a_ids, b_ids, a_ends, b_ends, get_decimal_lookup)
        )
        totals.update(n_a=len(a_ids), n_b=len(b_ids), n_groups=len(a_ends))
        pairs = np.unique_counts(
            a_ids.take(a_ends - 1).astype(np.int64) << _ID_BITS | b_ids.take(b_ends - 1)
        )
        link_counts.update(
            dict(zip(pairs.values.tolist(), pairs.counts.tolist(), strict=True))
        )
    link_fields = {"pairs": list(link_counts), "repeats": list(link_counts.values())}
    return {
        "doc_id": doc_id,
        "groups_sha256": digest.hexdigest() if link_counts else "",
        **totals,
        **link_fields,
    }


def _build_decimal_lookup(bits: int) -> pa.Array:
    """Build a lookup table of the decimal string of every integer below `2**bits`, each with a trailing comma."""
    return pc.binary_join_element_wise(
        pa.array(np.arange(1 << bits)).cast(pa.utf8()), "", ","
    )


def _serialise_groups(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    get_decimal_lookup: Callable[[int], pa.Array],
) -> np.ndarray:
    """Serialise a run's groups to bytes in the format `a1,a2|b1;a3|b2,b3`."""
    b_stops = a_ends + b_ends
    a_stops = a_ends + np.append(0, b_ends[:-1])
    is_boundary = np.zeros(b_stops[-1] + 1, bool)
    is_boundary[a_stops] = is_boundary[b_stops] = True
    is_b = np.logical_xor.accumulate(is_boundary[:-1])
    ids = np.empty(b_stops[-1], np.int32)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a_ids, b_ids
    _, offsets_buffer, data_buffer = (
        get_decimal_lookup(int(ids.max()).bit_length()).take(ids).buffers()
    )
    offsets = np.frombuffer(offsets_buffer, np.int32)
    text = np.frombuffer(data_buffer, np.uint8).copy()
    text[offsets[a_stops] - 1], text[offsets[b_stops] - 1] = ord("|"), ord(";")
    return text[: offsets[len(ids)] - 1]
