"""Utilities for encoding, grouping and sorting Arrow data."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def value_codes(values: pa.ChunkedArray | pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based codes, in order of first appearance. Null gets its own code."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        pc.dictionary_encode(values, null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def combine_codes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Encode each distinct combination of codes as a single code, in order of first appearance."""
    for codes in others:
        cardinality = int(codes.max()) + 1
        if (int(first.max()) + 1) * cardinality > np.iinfo(np.int64).max:
            first = value_codes(first)
        first = first * cardinality + codes
    return value_codes(first) if others else first


def first_row_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence. Codes must be numbered in order of first appearance."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def first_of_each(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by `key`, keeping the first occurrence."""
    for batch in filter(len, batches):
        yield batch.take(first_row_indices(value_codes(batch[key])))


def group_starts(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group. `rows` must be sorted by `keys`."""
    return np.flatnonzero(
        np.logical_or.reduce([_change_mask(rows[key]) for key in keys])
    )


def _change_mask(values: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first entry is always true."""
    if len(values) < 2 or values.null_count or pa.types.is_floating(values.type):
        return np.diff(value_codes(values), prepend=-1) != 0
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def group_slices(rows: pa.Table, keys: Sequence[str]) -> list[slice]:
    """Return one slice per group. `rows` must be sorted by `keys`."""
    return [
        slice(*bounds)
        for bounds in pairwise([*group_starts(rows, keys).tolist(), rows.num_rows])
    ]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split. Buffers one batch and one group at a time."""
    buffered, buffered_key = [], None
    for batch in filter(len, batches):
        last_start = int(group_starts(batch, keys)[-1])
        last_key = [batch[key][-1].as_py() for key in keys]
        if last_start > 0 or (buffered and last_key != buffered_key):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
        buffered_key = last_key
    if buffered:
        yield pa.Table.from_batches(buffered)


def sort_groups(
    rows: pa.Table,
    keys: Sequence[str],
    order: Sequence[str],
    unread: Sequence[str] = (),
) -> pa.Table:
    """Sort each group by `order` with `sort_keys` semantics, and drop the `unread` columns."""
    starts = group_starts(rows, keys)
    grouped = rows.append_column(
        "group_start", pa.array(np.repeat(starts, np.diff(starts, append=len(rows))))
    )
    return rows.drop_columns(unread).take(
        argsort_rows(grouped, ["group_start", *order])
    )


def argsort_rows(rows: pa.Table, order: Sequence[str]) -> np.ndarray:
    """Return the indices that sort `rows` by `order` with `sort_keys` semantics. The sort is stable."""
    criteria = []
    for key in order:
        values = rows[key.removesuffix(" desc")].combine_chunks()
        direction = "descending" if key.endswith(" desc") else "ascending"
        # Spark sorts NaN as the largest value, whereas Arrow puts it last in either direction.
        if pa.types.is_floating(values.type) and pc.any(pc.is_nan(values)).as_py():
            criteria.append((pc.is_nan(values), direction))
        criteria.append((values, direction))
    columns = pa.table({str(i): values for i, (values, _) in enumerate(criteria)})
    directions = [(str(i), direction) for i, (_, direction) in enumerate(criteria)]
    return pc.sort_indices(columns, directions).to_numpy().astype(np.intp)


def unbundled(
    solve: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    bundles: Sequence[Sequence[str]],
    names: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Unpack batches into the columns `names` and apply `solve`. Each multi-column bundle arrives as one array column."""

    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {}
        for bundle, values in zip(bundles, batch.columns):
            for offset, name in enumerate(bundle):
                indices = np.arange(offset, len(batch) * len(bundle), len(bundle))
                columns[name] = (
                    values.flatten().take(indices) if len(bundle) > 1 else values
                )
        return pa.record_batch({name: columns[name] for name in names})

    return solve(map(unpack_batch, batches))


def solve_groups(
    solve: Callable[[pa.Table], pa.Table],
    keys: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `solve` to a partition's sorted batches, passing multiple complete groups per call."""
    for rows in rebatch_by_group(batches, keys):
        yield from solve(rows).to_batches()
