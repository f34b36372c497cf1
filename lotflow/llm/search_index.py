"""A sharded inverted index for BM25, stored as a table.

Each task splits its documents into size-bounded shards and indexes them locally, so the build needs no
shuffle and frequent terms are spread across shards. Each posting list is compressed in blocks. Block
metadata records the last document and the maximum *impact*, the query-independent part of the score.
Scores are integers, so these upper bounds are exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lotflow.llm.corpus import VALID_UTF8_TEXT
from lotflow.llm.words import concat_ranges, chunk_text_batches

BLOCK_POSTINGS = 64

# Each shard has one metadata row with `doc_ids` and length `norms`, sorted by id, plus one row per `term` with its
# document frequency (`holders`), block metadata (`blocks`) and encoded `postings`.
INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "norms": pa.list_(pa.int64()),
    }
    | {
        "term": pa.utf8(),
        "holders": pa.int64(),
        "blocks": pa.binary(),
        "postings": pa.binary(),
    }
)
_BLOCK_DTYPE = np.dtype(
    [("last_document", "<i4"), ("best_impact", "<i4"), ("bytes", "<u2")]
)

# Byte translation table that lower-cases A-Z and maps non-alphanumeric ASCII characters to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# Each task assigns shard ids from its own range.
_SHARDS_PER_TASK = 2**24


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    def norm(self, doc_length: int, documents: int, terms: int) -> int:
        """Return the length norm, in thousandths, for a document of `doc_length` terms.

        The norm is the term frequency at which a term reaches half its maximum impact.
        """
        return self.k1_tenths * (
            100 - self.b_percent + self.b_percent * doc_length * documents // terms
        )


class PostingList:
    """A term's posting list in one shard. Documents are identified by their position in the shard."""

    def __init__(self, blocks: bytes, postings: bytes, norms: np.ndarray):
        metadata = np.frombuffer(blocks, _BLOCK_DTYPE)
        self.last_documents = metadata["last_document"].astype(np.int64)
        self.block_bytes = metadata["bytes"]
        # Documents past the last block map to an empty sentinel block.
        self.best_impacts = np.append(metadata["best_impact"], 0).astype(np.int64)
        self.best_impact = int(self.best_impacts.max())
        self.postings = np.frombuffer(postings, np.uint8)
        self.norms = norms

    def blocks_of(self, documents: np.ndarray) -> np.ndarray:
        """Return the index of the block that would contain each document."""
        return self.last_documents.searchsorted(documents)

    def read(
        self, blocks: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode only the given blocks and return their documents, in ascending order, and impacts."""
        is_selected = np.zeros(len(self.best_impacts), bool)
        is_selected[blocks] = True
        decoded = decode_varints(
            self.postings[is_selected[:-1].repeat(self.block_bytes)]
        )
        documents = decoded[::2].cumsum()
        term_freqs = decoded[1::2]
        # Delta encoding continues across blocks, so use each block's stored last document to correct for skipped blocks.
        stored_last_docs = self.last_documents[is_selected[:-1]]
        decoded_last_docs = documents.take(
            np.arange(1, len(stored_last_docs) + 1) * BLOCK_POSTINGS - 1, mode="clip"
        )
        documents += (stored_last_docs - decoded_last_docs).repeat(BLOCK_POSTINGS)[
            : len(documents)
        ]
        return documents, _compute_impacts(term_freqs, self.norms[documents])


def build_index(
    docs: DataFrame, bm25: Bm25 = Bm25(), shard_bytes: int = 2**24
) -> DataFrame:
    """Build an `INDEX_SCHEMA` table from `doc_id` and `text`. Persist it for reuse across `search` calls.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each
    shard covers about `shard_bytes` of text. A first pass computes the corpus-wide average document length.

    Texts that are null, empty or have no terms are skipped, and long texts are not truncated. Duplicate
    rows and rows with a null id are indexed as separate documents. Other columns are ignored regardless
    of name, and empty input produces an empty index.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{VALID_UTF8_TEXT} AS text",
        "spark_partition_id() AS task",
    )
    lengths = texts.select("text").mapInArrow(
        _compute_document_lengths, "length bigint"
    )
    num_docs, total_terms = lengths.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    norm = partial(bm25.norm, documents=num_docs, terms=total_terms)
    return texts.mapInArrow(
        partial(_build_shard_indexes, norm, shard_bytes),
        from_arrow_schema(INDEX_SCHEMA),
    )


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into a list of terms. `texts` must not contain nulls."""
    strings = texts.cast(pa.binary()).to_pylist()
    folded = b" ".join([*strings, b""]).translate(_CASE_FOLD_TABLE)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(folded, np.uint8) != 0, prepend=False)
    )
    starts = boundaries[::2]
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2]))
    terms = _to_binary_array(folded.translate(None, b"\0"), offsets).view(pa.utf8())
    return pa.ListArray.from_arrays(
        starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in strings)])), terms
    )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 31-bit integers as varints and return the bytes and each value's end offset.

    Each byte holds seven data bits. The high bit marks the last byte of a value.
    """
    widths = sum(
        (values >> shift > 0 for shift in (7, 14, 21, 28)),
        np.ones(len(values), np.uint8),
    )
    end_offsets = widths.cumsum(dtype=np.int32)
    encoded = np.zeros(widths.sum(), np.uint8)
    encoded[end_offsets - 1] = values & 0x7F | 0x80
    for byte_index in range(1, 5):
        value_indices = np.flatnonzero(widths > byte_index)
        encoded[end_offsets[value_indices] - 1 - byte_index] = (
            values[value_indices] >> 7 * byte_index & 0x7F
        )
    return encoded, end_offsets


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode integers written by `encode_varints`."""
    is_last_byte = encoded > 0x7F
    last_offsets = is_last_byte.nonzero()[0]
    values = encoded[last_offsets].astype(np.int64) - 0x80
    if len(last_offsets) < len(encoded):
        leading_offsets = (~is_last_byte).nonzero()[0]
        value_indices = leading_offsets - np.arange(len(leading_offsets))
        np.add.at(
            values,
            value_indices,
            encoded[leading_offsets]
            << 7 * (last_offsets[value_indices] - leading_offsets),
        )
    return values


def _compute_impacts(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute saturated term frequencies, in millionths."""
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + norms)


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _compute_document_lengths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        yield pa.record_batch(
            {"length": split_terms(batch["text"]).value_lengths().cast(pa.int64())}
        )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield each shard's documents sorted by id, with `text` replaced by `terms`."""
    buffer, buffered_bytes = [], 0
    for batch in chunk_text_batches(batches):
        terms = split_terms(batch["text"])
        buffer.append(
            batch.drop_columns("text")
            .append_column("terms", terms)
            .filter(np.diff(terms.offsets) > 0)
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= shard_bytes:
            shard = pa.Table.from_batches(buffer).sort_by("doc_id")
            buffer = []
            buffered_bytes = 0
            yield shard
    if buffer:
        shard = pa.Table.from_batches(buffer).sort_by("doc_id")
        buffer = []
        yield shard


def _build_shard_indexes(
    norm: partial, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for local_id, docs in enumerate(filter(len, _iter_shards(batches, shard_bytes))):
        shard = docs["task"][0].as_py() * _SHARDS_PER_TASK + local_id
        norms = np.array(
            list(map(norm, pc.list_value_length(docs["terms"]).to_pylist())), np.int64
        )
        metadata_row = {
            "shard": shard,
            "doc_ids": docs["doc_id"].to_pylist(),
            "norms": norms,
        }
        yield pa.RecordBatch.from_pylist([metadata_row], INDEX_SCHEMA)
        postings = _encode_posting_lists(*_collect_postings(docs["terms"]), norms)
        nulls = pa.nulls(len(postings["term"]), INDEX_SCHEMA.field("norms").type)
        yield pa.record_batch(
            {"shard": np.full(len(nulls), shard), "doc_ids": nulls, "norms": nulls}
            | postings,
            INDEX_SCHEMA,
        )


def _collect_postings(
    terms: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct terms, their document frequencies, and each posting's document and term frequency.

    Postings are grouped by term.
    """
    encoded = pc.list_flatten(terms).dictionary_encode().combine_chunks()
    keys = encoded.indices.to_numpy().astype(np.int64) * len(terms)
    keys += np.arange(len(terms), dtype=np.int32).repeat(pc.list_value_length(terms))
    keys, term_freqs = np.unique(keys, return_counts=True)
    return (
        encoded.dictionary,
        np.bincount(keys // len(terms)),
        (keys % len(terms)).astype(np.int32),
        term_freqs,
    )


def _encode_posting_lists(
    terms: pa.Array,
    doc_freqs: np.ndarray,
    documents: np.ndarray,
    term_freqs: np.ndarray,
    norms: np.ndarray,
) -> dict[str, pa.Array]:
    term_starts = doc_freqs.cumsum() - doc_freqs
    block_counts = -(-doc_freqs // BLOCK_POSTINGS)
    block_starts = (
        term_starts.repeat(block_counts) + concat_ranges(block_counts) * BLOCK_POSTINGS
    )
    block_ends = np.append(block_starts[1:], len(documents)) - 1
    block_bounds = np.append(0, block_counts.cumsum())
    deltas = np.diff(documents, prepend=np.int32(0))
    deltas[term_starts] = documents[term_starts]
    encoded, end_offsets = encode_varints(
        np.column_stack([deltas, term_freqs.astype(np.int32)]).ravel()
    )
    offsets = np.append(0, end_offsets[2 * block_ends + 1])
    blocks = np.empty(len(block_starts), _BLOCK_DTYPE)
    blocks["last_document"], blocks["bytes"] = documents[block_ends], np.diff(offsets)
    blocks["best_impact"] = np.maximum.reduceat(
        _compute_impacts(term_freqs, norms[documents]), block_starts
    )
    return {
        "term": terms,
        "holders": doc_freqs,
        "blocks": _to_binary_array(
            blocks.tobytes(), block_bounds * _BLOCK_DTYPE.itemsize
        ),
        "postings": _to_binary_array(encoded, offsets[block_bounds]),
    }
