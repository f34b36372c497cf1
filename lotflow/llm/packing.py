"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece with capacity / (k + 1) < length <= capacity / k belongs to size class k, and a full sequence of
that class holds exactly k pieces. The only state is one open sequence per class, so each task packs
its own partition in a single streaming pass with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lotflow.functions.columns import named_columns
from lotflow.llm.corpus import VALID_UTF8_TEXT
from lotflow.llm.tokens import make_encoder, read_tokenizer
from lotflow.llm.words import chunk_text_batches

_PIECE_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "doc_tokens": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
    "size_class": "bigint",
    "token_ids": "binary",
}

# Each task allocates sequence ids from its own non-overlapping range.
_SEQUENCES_PER_TASK = 2**33


@dataclass(frozen=True)
class HarmonicConfig:
    """Size class configuration for harmonic packing.

    The last of the `classes` covers all shorter pieces and packs as many as fit. A piece that would leave
    more than `max_slack` tokens of its slot unused is split so that it exactly fills a slot of the next
    class. With `max_slack=None`, anything that fits in a sequence stays whole, at the cost of more padding.
    """

    capacity: int = 1024
    classes: int = 12
    max_slack: int | None = 32

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or (self.max_slack or 0) < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_slack not negative"
            )

    def size_class(self, length: int) -> int:
        """Return the size class for a piece of the given length."""
        return min(self.capacity // length, self.classes)

    def cut(self, num_tokens: int) -> Iterator[int]:
        """Split a document of `num_tokens` tokens into pieces and yield their lengths in order."""
        while num_tokens:
            length = min(num_tokens, self.capacity)
            k = self.size_class(length)
            if (
                self.max_slack is not None
                and k < self.classes
                and self.capacity // k - length > self.max_slack
            ):
                length = self.capacity // (k + 1)
            yield length
            num_tokens -= length


class _OpenSequences:
    """Tracks the open sequence for each size class as (sequence id, piece count, token count)."""

    def __init__(self, harmonic: HarmonicConfig, first_id: int):
        self.harmonic = harmonic
        self.new_ids = count(first_id)
        self.of_class = {}

    def place(self, length: int) -> tuple[int, int, int]:
        """Assign the next piece to a sequence and return (sequence id, offset, size class)."""
        k = self.harmonic.size_class(length)
        sequence_id, num_pieces, num_tokens = self.of_class.get(k, (None, 0, 0))
        is_full = (
            num_pieces == k
            if k < self.harmonic.classes
            else num_tokens + length > self.harmonic.capacity
        )
        if sequence_id is None or is_full:
            sequence_id = next(self.new_ids)
            num_pieces = 0
            num_tokens = 0
        self.of_class[k] = (sequence_id, num_pieces + 1, num_tokens + length)
        return sequence_id, num_tokens, k


def pack_documents(
    docs: DataFrame,
    harmonic: HarmonicConfig = HarmonicConfig(),
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise rows of `doc_id` and `text`, append `end_id` to each document, and pack the tokens into sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, its `size_class`, and its `token_ids` as little-endian
    unsigned 32-bit integers. Offsets are contiguous; sequence ids are not.

    Null or empty text produces only the end token. Long text fills whole sequences. Duplicate rows and
    rows with a null id are packed normally, and empty input returns no rows. Each partition is sorted by
    id, so task retries produce the same assignments. Other columns are ignored regardless of their names.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{VALID_UTF8_TEXT} AS text",
        "spark_partition_id() AS task",
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in _PIECE_COLUMNS.items())
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_pack_batches, definition, harmonic, end_id), schema
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = HarmonicConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `token_ids` padded to `capacity` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = (
        "array_sort(collect_list(struct(`offset`, doc_id, length, token_ids)))"
    )
    padding = f"repeat('{pad_id.to_bytes(4, 'little').hex()}', int({capacity} - used))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*named_columns(pieces=sorted_pieces, used="sum(length)"))
        .selectExpr(
            "sequence_id",
            f"unhex(array_join(transform(pieces, piece -> hex(piece.token_ids)), '') || {padding}) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _pack_batches(
    definition: Broadcast,
    harmonic: HarmonicConfig,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = sequences = None
    for chunk in chunk_text_batches(batches):
        if encode is None:
            encode = make_encoder(definition.value)
            sequences = _OpenSequences(
                harmonic, chunk["task"][0].as_py() * _SEQUENCES_PER_TASK
            )
        pieces = []
        for doc_id, text in zip(
            chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), strict=True
        ):
            ids = np.append(encode(text), end_id).astype("<u4")
            start = 0
            for length in harmonic.cut(len(ids)):
                assignment = sequences.place(length)
                pieces.append(
                    (
                        doc_id,
                        start,
                        length,
                        len(ids),
                        *assignment,
                        ids[start : start + length].tobytes(),
                    )
                )
                start += length
        *int_columns, token_ids = zip(*pieces, strict=True)
        columns = [
            *(pa.array(values, pa.int64()) for values in int_columns),
            pa.array(token_ids, pa.binary()),
        ]
        yield pa.record_batch(columns, names=list(_PIECE_COLUMNS))
