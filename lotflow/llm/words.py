"""Finding and hashing the words of many texts at once, inside a task.

Words and n-grams are compared by 64-bit hashes, so two different ones count as equal once in about 10^19 times.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on about this many bytes at a time, which bounds memory and keeps the arrays in cache.
_CHUNK_BYTES = 1 << 18

# Odd multipliers with well-spread bits: the golden ratio, and the two of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_WHITESPACE = " \t\n\v\f\r"

# The code points of the alphabets that write vowels or accents as combining marks.
_SCRIPTS_WITH_MARKS = range(0x300, 0x2000)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recut batches into small runs of whole texts."""
    for batch in filter(len, batches):
        chunk = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1) // size
        for first, last in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(batch)]
        ):
            yield batch.slice(first, last - first)


def all_characters() -> np.ndarray:
    """Every code point as a string of one character, to build look-up tables from."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def build_whitespace_symbol_table() -> np.ndarray:
    """A symbol per code point, 0 between words. Words end at ASCII white space, and A-Z equal a-z."""
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] = symbols[ord("a") : ord("z") + 1]
    symbols[list(map(ord, _WHITESPACE))] = 0
    return symbols


def build_alphanumeric_symbol_table() -> np.ndarray:
    """A symbol per code point, 0 between words. Words are letters and digits of any script, in either case."""
    characters = all_characters()
    symbols = characters.view(np.uint32) * np.strings.isalnum(characters)
    capitals = np.flatnonzero(np.strings.isupper(characters) & (symbols > 0))
    symbols[capitals] = [ord(chr(code).lower()[0]) for code in capitals]
    marks = [
        code
        for code in _SCRIPTS_WITH_MARKS
        if unicodedata.category(chr(code)).startswith("M")
    ]
    symbols[marks] = marks
    return symbols


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, so that every bit depends on all others."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each of `sizes`, one run after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass(frozen=True)
class Characters:
    """The code points of several texts, each followed by a space. Text i starts at `bounds[i]`."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Decode texts, none of which is null."""
        strings = texts.to_pylist()
        codes = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        return cls(codes, np.cumsum([0, *(len(text) + 1 for text in strings)]))

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many characters of each text are marked."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.bounds))

    def words(self, alphabet: np.ndarray) -> "Words":
        """The words under an alphabet. Each hash is a polynomial over the word's symbols."""
        symbols = alphabet.take(self.codes)
        edges = np.flatnonzero(np.diff(symbols != 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        powers = np.full(len(symbols), _GOLDEN, np.uint64).cumprod()
        # The powers rise through the whole chunk, so each sum is divided by the power at its word's start.
        inverses = powers[::-1][starts] * np.uint64(pow(_GOLDEN, -len(symbols), 2**64))
        hashes = mix_hash64(np.add.reduceat(powers * symbols, starts) * inverses)
        return Words(hashes, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """The words of several texts, and where they lie among the `Characters`. Text i starts at word `bounds[i]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def total(self, values: np.ndarray) -> np.ndarray:
        """A value per word, summed for each text."""
        return np.bincount(self.owners, values, len(self.sizes))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the hash of the `n` words from it on, and whether its text really has that many left."""
        left = np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.hashes))
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        combined = self.hashes
        for step in range(1, n):
            combined = combined * _GOLDEN + padded[step : step + len(left)] * (
                left > step
            )
        return mix_hash64(combined), left >= n
