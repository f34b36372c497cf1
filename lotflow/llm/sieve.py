"""A size-bounded Bloom filter that drops most non-matching rows before a join's shuffle.

It has no false negatives, so it never changes a result. A very large key set only raises the false positive rate.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lotflow.functions.columns import with_columns, named_columns

# Maximum filter size in 64-bit words (32 MB).
_MAX_WORDS = 2**22

# A key's low bits select a word. The 6-bit fields at these offsets in the key select the three bits to set in it.
_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of `size` 64-bit words. `words` holds the non-zero ones as rows of `place` (index) and `mask`."""

    size: int
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key_expr: str, bits_per_key: int = 16) -> "Sieve":
        """Build a filter from the 64-bit hashes that the SQL expression `key_expr` produces for `df`."""
        num_words = min(_MAX_WORDS, 1 << (df.count() * bits_per_key // 64).bit_length())
        masks_df = df.selectExpr(
            f"({key_expr}) & {num_words - 1} AS place", f"{_bit_mask(key_expr)} AS mask"
        )
        return cls(
            num_words,
            masks_df.groupBy("place").agg(*named_columns(mask="bit_or(mask)")),
        )

    def mark(self, df: DataFrame, key_expr: str, output_col: str) -> DataFrame:
        """Add a new boolean column `output_col` that is true if the hash `key_expr` might be in the filter."""
        words_df = broadcast(
            self.words.selectExpr(f"struct(place, mask) AS {output_col}")
        )
        joined_df = df.join(
            words_df,
            expr(f"{output_col}.place = ({key_expr}) & {self.size - 1}"),
            "left",
        )
        return with_columns(
            joined_df,
            **{
                output_col: f"(({_bit_mask(key_expr)}) & ~coalesce({output_col}.mask, 0)) = 0"
            },
        )

    def for_tasks(self) -> Broadcast:
        """Broadcast the filter as a dense array for use with `probe_bloom_filter`."""
        nonzero_words = self.words.toArrow()
        bitset = np.zeros(self.size, np.int64)
        bitset[nonzero_words["place"].to_numpy()] = nonzero_words["mask"].to_numpy()
        return self.words.sparkSession.sparkContext.broadcast(bitset)


def probe_bloom_filter(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit `keys` that might be in the filter."""
    masks = bitset.take(keys & (len(bitset) - 1))
    indices = np.flatnonzero(masks != 0)
    for shift in _SHIFTS:
        indices = indices[masks[indices] >> (keys[indices] >> shift & 63) & 1 == 1]
    return indices


def _bit_mask(key_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key_expr}, {shift}) & 63))" for shift in _SHIFTS
    )
