"""Block-wise sparse matrix multiplication within a single task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotflow.llm.words import concat_ranges

# Maximum number of intermediate values that a multiplication materializes at once.
_MAX_EXPANDED_ENTRIES = 1 << 20

# Dense multiplication is cheaper for a column that contributes to more than this fraction of the output cells.
_DENSITY_THRESHOLD = 1 / 256


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i holds entries `bounds[i]` to `bounds[i + 1]`: distinct `columns` and their `weights`."""

    bounds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, columns: pa.ChunkedArray, weights: pa.ChunkedArray | None = None
    ) -> "SparseRows":
        """Build a matrix with one row per list of column indices. Weights default to 1."""
        indices = pc.list_flatten(columns).to_numpy()
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(columns).to_numpy())]
        )
        return cls(
            offsets,
            indices,
            (
                np.ones(len(indices))
                if weights is None
                else pc.list_flatten(weights).to_numpy()
            ),
        )

    def product(self, left: slice, right: slice) -> np.ndarray:
        """For each pair of rows from `left` and `right`, sum the left row's weights over their shared columns."""
        height = left.stop - left.start
        width = right.stop - right.start
        result = np.zeros((height, width))
        left_rows, left_columns, weights = self._by_column(left)
        right_rows, right_columns, _ = self._by_column(right)
        if not len(left_rows) or not len(right_rows):
            return result
        first_match = np.searchsorted(right_columns, left_columns)
        match_counts = (
            np.searchsorted(right_columns, left_columns, "right") - first_match
        )
        left_counts = np.searchsorted(
            left_columns, left_columns, "right"
        ) - np.searchsorted(left_columns, left_columns)
        is_dense = left_counts * match_counts > max(
            1 / _DENSITY_THRESHOLD, _DENSITY_THRESHOLD * result.size
        )

        dense_columns = np.unique(left_columns[is_dense])
        panel_size = max(1, _MAX_EXPANDED_ENTRIES // max(height, width))
        for start in range(0, len(dense_columns), panel_size):
            panel_columns = dense_columns[start : start + panel_size]
            right_indicator = _to_dense(
                right_rows,
                right_columns,
                np.ones(len(right_rows)),
                width,
                panel_columns,
            )
            result += (
                _to_dense(left_rows, left_columns, weights, height, panel_columns)
                @ right_indicator.T
            )

        match_counts[is_dense] = 0
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(match_counts) // _MAX_EXPANDED_ENTRIES))
            + 1
        )
        for start, stop in pairwise([0, *split_points, len(match_counts)]):
            entries = np.repeat(np.arange(start, stop), match_counts[start:stop])
            matched_rows = right_rows[
                first_match[entries] + concat_ranges(match_counts[start:stop])
            ]
            result += np.bincount(
                left_rows[entries] * width + matched_rows, weights[entries], result.size
            ).reshape(result.shape)
        return result

    def _by_column(self, rows: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the relative row index, column and weight of each entry in `rows`, sorted by column."""
        offsets = self.bounds[rows.start : rows.stop + 1]
        order = np.argsort(self.columns[offsets[0] : offsets[-1]])
        row_indices = np.repeat(np.arange(len(offsets) - 1), offsets[1:] - offsets[:-1])
        return (
            row_indices[order],
            self.columns[offsets[0] + order],
            self.weights[offsets[0] + order],
        )


def _to_dense(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    height: int,
    panel_columns: np.ndarray,
) -> np.ndarray:
    """Build a dense matrix from the entries in `panel_columns`, which must be sorted."""
    in_panel = np.isin(columns, panel_columns)
    matrix = np.zeros((height, len(panel_columns)))
    matrix[rows[in_panel], np.searchsorted(panel_columns, columns[in_panel])] = weights[
        in_panel
    ]
    return matrix
