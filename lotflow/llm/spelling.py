"""A letter trigram model, fitted on trusted texts, that distinguishes real words from word-like gibberish."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lotflow.functions.columns import agg_each
from lotflow.llm.corpus import bounded_sample, select_keyed_texts
from lotflow.llm.words import (
    Characters,
    all_characters,
    build_alphanumeric_symbol_table,
    chunk_text_batches,
)
from lotflow.sources.scratch import materialize, short_lived_steps

# Width of a trigram hash in bits, which caps the frequency table at 1 MB.
_HASH_BITS = 18

# An odd multiplier with well-distributed bits, derived from the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1

# A trigram is rare if it occurs in at most this fraction of the trusted texts.
_RARE_SHARE = 0.001


@dataclass(frozen=True)
class SpellingModel:
    """The document frequency of each hashed trigram (`holders`) and the hashes of the training texts (`texts`)."""

    holders: np.ndarray
    texts: frozenset[int]

    def rare_trigrams(
        self, characters: Characters, text_hashes: list[int], letter_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's rare and total trigrams. A training text's own contribution to a frequency is excluded."""
        hashes, offsets = _hash_trigrams(characters, letter_table)
        thresholds = np.array(
            [text_hash in self.texts for text_hash in text_hashes], np.int32
        ) + int(_RARE_SHARE * len(self.texts))
        rare_indices = np.flatnonzero(
            self.holders.take(hashes) <= thresholds.repeat(np.diff(offsets))
        )
        return np.diff(rare_indices.searchsorted(offsets)), np.diff(offsets)


def fit_spelling_model(
    docs_df: DataFrame, trusted_df: DataFrame, max_training_rows: int = 20_000
) -> SpellingModel:
    """Fit the model on the deduplicated, untruncated texts of up to `max_training_rows` ids from `trusted_df`."""
    with short_lived_steps(docs_df.sparkSession):
        sampled_ids_df = bounded_sample(
            materialize(trusted_df.select("doc_id").distinct()),
            "doc_id",
            max_training_rows,
        )
        texts_df = select_keyed_texts(
            docs_df.select("doc_id", "text").join(broadcast(sampled_ids_df), "doc_id")
        )
        distinct_df = materialize(
            texts_df.select("row_key.text_hash", "text").distinct()
        )
        counts_df = distinct_df.select("text").mapInArrow(
            _count_document_frequencies, "trigram bigint, holders bigint"
        )
        totals = counts_df.groupBy("trigram").agg(*agg_each("sum", "holders")).toArrow()
        doc_freqs = np.zeros(1 << _HASH_BITS, "i4")
        doc_freqs[totals["trigram"].to_numpy()] = totals["holders"].to_numpy()
        return SpellingModel(
            doc_freqs,
            frozenset(
                distinct_df.select("text_hash").toArrow()["text_hash"].to_pylist()
            ),
        )


def letter_alphabet() -> np.ndarray:
    """Build a lookup table from code point to case-insensitive letter symbol, with 0 for non-letters."""
    return build_alphanumeric_symbol_table() * ~np.strings.isnumeric(all_characters())


def _hash_trigrams(
    characters: Characters, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all letter trigrams and each text's offset into them."""
    symbols = letter_table.take(characters.codes)
    first = symbols[:-2]
    second = symbols[1:-1]
    third = symbols[2:]
    positions = np.flatnonzero(np.minimum(np.minimum(first, second), third) > 0)
    hashes = (
        (first * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER + third
    ) * _HASH_MULTIPLIER >> 32 - _HASH_BITS
    return hashes.take(positions), positions.searchsorted(characters.bounds)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = letter_alphabet()
    doc_freqs = np.zeros(1 << _HASH_BITS, np.int64)
    for chunk in chunk_text_batches(batches):
        hashes, offsets = _hash_trigrams(Characters.of(chunk["text"]), letter_table)
        for doc_trigrams in np.split(hashes, offsets[1:-1]):
            # NumPy increments a repeated index only once, so each trigram counts once per document.
            doc_freqs[doc_trigrams] += 1
    yield pa.record_batch(
        {"trigram": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )
