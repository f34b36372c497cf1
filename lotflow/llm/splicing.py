"""Distributed tokenization of very long texts in overlapping chunks, with the same result as a single pass.

A chunk owns the tokens that end in its byte range, and is encoded with extra context on both sides.
Adjacent chunks are spliced at the token that spans their boundary, provided that both produced that token:

* BPE produces a token sequence if and only if it reproduces every adjacent pair when run on that pair's
  bytes alone: the first merge across a boundary would also rank highest within those two tokens. In a
  splice at a shared token, every adjacent pair comes from one actual encoding, so the condition holds.
* A byte-level tokenizer first splits its text into words. A word boundary depends on at most four
  characters on either side, so the shared token must be at least that far from where the text was cut.

Chunks that start inside a long run such as `aaaa...` can be misaligned. The chunks around a mismatched
boundary are re-encoded with wider overlaps until the overlaps extend past the start of the run.
Correctness does not require equal overlaps in adjacent chunks, so the rest of the text is encoded only once.
"""

import logging
import math
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.llm.tokens import Vocabulary
from lotflow.session import task_count
from lotflow.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum size of four UTF-8 characters, in bytes.
_MARGIN = 16

_WINDOW_GROWTH_FACTOR = 8
_CHUNKS_PER_BATCH = 32

# Identifies a chunk: its text, its index, and the total number of chunks in that text.
CHUNK_POSITION_SCHEMA = pa.schema(
    dict.fromkeys(["text_id", "chunk", "chunks"], pa.int64())
)

# A window holds the chunks from byte `start` to `stop`. Its `text` begins at byte `origin` of a text of `size` bytes.
_WINDOW_SCHEMA = pa.schema(
    dict.fromkeys(["text_id", "start", "stop", "origin", "size"], pa.int64())
    | {"text": pa.utf8()}
)

# Offsets of the tokens spanning a chunk's two boundaries: empty at the text's ends, null if too close to a window edge.
_BOUNDARY_TOKENS_SCHEMA = pa.schema(
    dict.fromkeys(["over_start", "over_stop"], pa.list_(pa.int64()))
)


@dataclass(frozen=True)
class Chunking:
    """Texts longer than `chunk_bytes` are split into chunks of that size, with `overlap_bytes` of context per side."""

    chunk_bytes: int = 32_768
    overlap_bytes: int = 256

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or self.overlap_bytes < 1:
            raise ValueError("chunk_bytes and overlap_bytes must be positive")

    @property
    def span(self) -> int:
        """The number of chunks per window, chosen so that each byte is encoded at most three times per pass."""
        return math.ceil(self.overlap_bytes / self.chunk_bytes)

    def widened(self) -> "Chunking":
        """Return a copy with the same chunk size and a wider overlap."""
        return Chunking(self.chunk_bytes, _WINDOW_GROWTH_FACTOR * self.overlap_bytes)


class Tokens(NamedTuple):
    """Token `ids` and their end byte offsets in the text (`ends`). A prefix space lies before byte 0."""

    ids: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, ids: np.ndarray, origin: int = 0) -> "Tokens":
        """Compute end offsets for the token ids of a text, or of a substring that begins at byte `origin`."""
        return cls(
            ids.astype(np.int32),
            vocabulary.sizes.take(ids).cumsum() + (origin - vocabulary.lead),
        )


def split_by_length(
    texts_df: DataFrame, chunking: Chunking
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose `text` fits in one chunk, and the longer rows, materialized with a unique `text_id`."""
    is_long = f"octet_length(text) > {chunking.chunk_bytes}"
    long_df = materialize(
        with_columns(texts_df.where(is_long), text_id="monotonically_increasing_id()")
    )
    return texts_df.where(f"NOT {is_long}"), long_df


def map_token_chunks(
    texts_df: DataFrame,
    load: Callable[[], Sequence[Vocabulary]],
    chunking: Chunking,
    describe: Callable[..., dict],
    schema: pa.Schema,
) -> DataFrame:
    """Return one row of `CHUNK_POSITION_SCHEMA` and `schema` per chunk, re-encoding until all boundaries match.

    `texts_df` must be materialized and have `text_id` and `text` columns. `load` returns the vocabularies
    within each task. `describe` receives a chunk's start byte offset and its `Tokens` for each vocabulary,
    and returns the chunk's values for `schema`.
    """
    num_partitions, schema = task_count(texts_df.sparkSession), pa.schema(
        [*CHUNK_POSITION_SCHEMA, *_BOUNDARY_TOKENS_SCHEMA, *schema]
    )

    def encode_chunks(df: DataFrame, pass_chunking: Chunking) -> DataFrame:
        windows_df = df.select("text_id", "text", "only").mapInArrow(
            partial(_split_into_windows, pass_chunking),
            from_arrow_schema(_WINDOW_SCHEMA),
        )
        encode = partial(
            _encode_windows, load, describe, schema, pass_chunking.chunk_bytes
        )
        return materialize(
            windows_df.repartition(num_partitions, "text_id", "start").mapInArrow(
                encode, from_arrow_schema(schema)
            )
        )

    chunks_df = encode_chunks(
        with_columns(texts_df, only="CAST(NULL AS array<bigint>)"), chunking
    )
    while True:
        chunking = chunking.widened()
        mismatched_df = materialize(
            _find_boundary_mismatch_windows(chunks_df, chunking.span)
        )
        if mismatched_df.isEmpty():
            return chunks_df.drop(*_BOUNDARY_TOKENS_SCHEMA.names)
        logger.info(
            "widening the overlaps of some chunks to %d bytes", chunking.overlap_bytes
        )
        valid_df = with_columns(chunks_df, number=f"chunk div {chunking.span}").join(
            mismatched_df, ["text_id", "number"], "anti"
        )
        retry_df = texts_df.join(
            mismatched_df.groupBy("text_id").agg(
                *named_columns(only="collect_list(number)")
            ),
            "text_id",
        )
        chunks_df = union_all(
            [valid_df.drop("number"), encode_chunks(retry_df, chunking)]
        )


def _find_boundary_mismatch_windows(chunks_df: DataFrame, span: int) -> DataFrame:
    """Return the `text_id` and `number` of each `span`-chunk window within `span` chunks of a mismatched boundary."""
    boundaries_df = chunks_df.selectExpr(
        "text_id",
        "stack(2, chunk, over_start, chunk + 1, over_stop) AS (seam, offsets)",
    )
    agg_exprs = named_columns(
        agree="count(offsets) = count(*) AND min(offsets) = max(offsets)"
    )
    mismatched_df = (
        boundaries_df.groupBy("text_id", "seam").agg(*agg_exprs).where("NOT agree")
    )
    nearby_windows_expr = f"sequence(greatest(seam - {span}, 0) div {span}, (seam + {span - 1}) div {span})"
    return mismatched_df.selectExpr(
        "text_id", f"explode({nearby_windows_expr}) AS number"
    ).distinct()


def iter_windows(
    data: bytes, chunking: Chunking, only: Container[int] = ()
) -> Iterator[dict]:
    """Yield the windows of a UTF-8 text as `_WINDOW_SCHEMA` rows without `text_id`. Characters are never split.

    Windows are numbered from 0. If `only` is non-empty, only the windows it lists are yielded.
    """

    def extend_by_overlap(boundary: int, direction: int) -> int:
        offset = min(max(boundary + direction * chunking.overlap_bytes, 0), len(data))
        while offset < len(data) and data[offset] & 0xC0 == 0x80:
            offset += direction
        return offset

    step = chunking.span * chunking.chunk_bytes
    for start in (
        start
        for start in range(0, len(data), step)
        if not only or start // step in only
    ):
        stop = min(start + step, len(data))
        origin = extend_by_overlap(start, -1)
        end = extend_by_overlap(stop, 1)
        yield {
            "start": start,
            "stop": stop,
            "origin": origin,
            "size": len(data),
            "text": data[origin:end].decode(),
        }


def iter_chunk_tokens(
    vocabulary: Vocabulary, window: dict, chunk_bytes: int
) -> Iterator[tuple[Tokens, list[int] | None, list[int] | None]]:
    """For each chunk in a window, yield its tokens and its two `_BOUNDARY_TOKENS_SCHEMA` values."""
    ids, ends = Tokens.of(
        vocabulary, vocabulary.encode(window["text"]), window["origin"]
    )
    min_offset = window["origin"] + _MARGIN if window["origin"] else -math.inf
    max_offset = ends[-1] - _MARGIN if ends[-1] < window["size"] else math.inf

    def find_boundary_token(boundary: int) -> tuple[int, list[int] | None]:
        index = int(ends.searchsorted(boundary, "right")) if boundary else 0
        if boundary in (0, window["size"]):
            return index, []
        start = int(ends[index] - vocabulary.sizes[ids[index]])
        end = int(ends[index])
        return index, (
            [start, end] if min_offset <= start and end <= max_offset else None
        )

    boundaries = [*range(window["start"], window["stop"], chunk_bytes), window["stop"]]
    for (start_index, start_offsets), (stop_index, stop_offsets) in pairwise(
        map(find_boundary_token, boundaries)
    ):
        yield Tokens(
            ids[start_index:stop_index], ends[start_index:stop_index]
        ), start_offsets, stop_offsets


def _split_into_windows(
    chunking: Chunking, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = (
        window | {"text_id": text_id.as_py()}
        for batch in batches
        for text_id, text, window_numbers in zip(
            batch["text_id"], batch["text"], batch["only"], strict=True
        )
        for window in iter_windows(
            text.as_buffer().to_pybytes(), chunking, set(window_numbers.as_py() or ())
        )
    )
    for window_batch in batched(windows, math.ceil(_CHUNKS_PER_BATCH / chunking.span)):
        yield pa.RecordBatch.from_pylist(window_batch, _WINDOW_SCHEMA)


def _encode_windows(
    load: Callable[[], Sequence[Vocabulary]],
    describe: Callable,
    schema: pa.Schema,
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    get_vocabularies = cache(load)

    def iter_chunk_rows(window: dict) -> Iterator[dict]:
        text_fields = {
            "text_id": window["text_id"],
            "chunks": math.ceil(window["size"] / chunk_bytes),
        }
        chunks = zip(
            *(
                iter_chunk_tokens(vocabulary, window, chunk_bytes)
                for vocabulary in get_vocabularies()
            ),
            strict=True,
        )
        for chunk_index, encodings in enumerate(chunks, window["start"] // chunk_bytes):
            tokens, *boundaries = zip(*encodings, strict=True)
            offsets = (
                None if None in boundary else sum(boundary, [])
                for boundary in boundaries
            )
            boundary_fields = dict(
                zip(_BOUNDARY_TOKENS_SCHEMA.names, offsets, strict=True)
            )
            yield text_fields | {"chunk": chunk_index} | boundary_fields | describe(
                chunk_index * chunk_bytes, *tokens
            )

    rows = (
        row
        for batch in batches
        for window in batch.to_pylist()
        for row in iter_chunk_rows(window)
    )
    for row_batch in batched(rows, _CHUNKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(row_batch, schema)
