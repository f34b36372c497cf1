"""A merge-on-read Parquet table that supports atomic upserts by key.

Plain Parquet has no MERGE. Each numbered version is a directory containing the new rows for the keys
it changes, and becomes visible only once its commit marker is written. Write cost is therefore
proportional to the size of the change, partial writes are invisible, and writing a version is
idempotent, which gives restarted streams exactly-once semantics. Files are sorted by key, so reading
a few keys skips most Parquet pages. Superseded directories are left to the owner's retention policy.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.operators.joins import (
    join_null_safe,
    build_key_pushdown_filter,
    semi_join_null_safe,
)
from lotflow.sources import files
from lotflow.sources.tables import read_table, create_overwrite_writer

_COMMIT_MARKER = "_COMMITTED"

# A Parquet page is the minimum that a point lookup has to decode in each file.
_ROWS_PER_PAGE = 2_000


class TableOwnershipError(RuntimeError):
    """Raised when a table contains versions written by another stream or job."""


class _VersionListing(NamedTuple):
    """The inclusive range of versions stored in one directory."""

    first: int
    last: int


class KeyedTable:
    """A versioned table stored in `folder`. Requires a single writer at a time and increasing version numbers.

    A key may have any number of rows, and key comparison is null-safe. Without `keys`, the table is
    append-only. Compaction is tiered: every `compact_every` versions are merged into one directory, and
    every `compact_every` of those are merged in turn. This limits the directories that a read opens
    without ever rewriting version 0, the large initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        compact_every: int = 16,
    ):
        if compact_every < 2:
            raise ValueError("compact_every must be at least 2")
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.compact_every = compact_every
        self._schema: StructType | None = None

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the latest snapshot, or the one preceding version `before`, or None if no such commit exists.

        `only` contains a subset of the key columns and restricts the result to matching rows.
        Its first column is used for predicate pushdown, so it should be the table's first key column.
        """
        parts = self._live_parts(before)
        return (
            _drop_tombstones_and_metadata(self._newest_rows(parts, only))
            if parts
            else None
        )

    def written(self, before: int, near: DataFrame) -> DataFrame:
        """Return a superset of the rows from `read` that match `near` on the first key column, without a shuffle.

        The result may include superseded rows and rows for other keys.
        """
        return _drop_tombstones_and_metadata(
            self._scan(self._live_parts(before)).filter(
                build_key_pushdown_filter(near, self.keys[0])
            )
        )

    def together_with(
        self, new_df: DataFrame, keys: Sequence[str], before: int
    ) -> DataFrame:
        """Union `new_df` with the rows that match it on `keys` in the snapshot preceding version `before`."""
        existing_df = self.read(before, only=new_df.selectExpr(*keys))
        return new_df if existing_df is None else union_all([new_df, existing_df])

    def claim(self, stream_id: str) -> None:
        """Register a stream as the table's writer. Raises `TableOwnershipError` if another wrote versions above 0.

        A stream with a new checkpoint restarts its batch IDs, so its batches would be mistaken for committed ones.
        """
        owner_path = f"{self.folder}/_stream"
        if files.read_text(self.spark, owner_path) == stream_id:
            return
        if any(part.last > 0 for part in self._live_parts()):
            raise TableOwnershipError(
                f"{self.folder} was filled from another checkpoint; use that, or a new table"
            )
        files.write_text(self.spark, owner_path, stream_id)

    def setting(self, name: str, default: str) -> str:
        """Return an immutable table property, initializing it to `default` on first access."""
        property_path = f"{self.folder}/_{name}"
        if not files.read_text(self.spark, property_path):
            files.write_text(self.spark, property_path, default)
        return files.read_text(self.spark, property_path)

    def has_version(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return files.exists(
            self.spark,
            f"{self._path(_VersionListing(version, version))}/{_COMMIT_MARKER}",
        )

    def write(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df`, replacing all existing rows for its keys, and return the written rows.

        Existing rows for the keys in `cleared` are also deleted, even if `df` has no rows for them.
        """
        part = _VersionListing(version, version)
        if not self.has_version(version):
            tombstones = (
                []
                if cleared is None
                else [cleared.selectExpr(*self.keys, "true AS _is_removal")]
            )
            changes_df = union_all([with_columns(df, _is_removal="false"), *tombstones])
            self._commit(with_columns(changes_df, _version=f"{version}L"), part)
            self._compact(version)
        return _drop_tombstones_and_metadata(self._scan([part]))

    def _compact(self, version: int) -> None:
        span = 1
        while version and version % (span * self.compact_every) == 0:
            span *= self.compact_every
        parts = (
            [part for part in self._live_parts() if part.first > version - span]
            if span > 1
            else []
        )
        if len(parts) > 1:
            self._commit(
                self._newest_rows(parts), _VersionListing(parts[0].first, version)
            )

    def _commit(self, df: DataFrame, part: _VersionListing) -> None:
        writer = create_overwrite_writer(
            df.sortWithinPartitions(*self.keys) if self.keys else df, self._path(part)
        )
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            self._path(part)
        )
        self._schema = df.schema
        files.write_text(self.spark, f"{self._path(part)}/{_COMMIT_MARKER}")

    def _live_parts(self, before: int | None = None) -> list[_VersionListing]:
        """Return the minimal set of committed version ranges that covers all versions, oldest first."""
        markers = files.glob_paths(self.spark, f"{self.folder}/*/{_COMMIT_MARKER}")
        parts = [
            _VersionListing(*map(int, marker.split("/")[-2].split("-")))
            for marker in markers
        ]
        live_parts = []
        for part in sorted(parts, key=lambda part: (part.first, -part.last)):
            if (before is None or part.last < before) and (
                not live_parts or part.first > live_parts[-1].last
            ):
                live_parts.append(part)
        return live_parts

    def _newest_rows(
        self, parts: Sequence[_VersionListing], only: DataFrame | None = None
    ) -> DataFrame:
        pushdown_filter = (
            None if only is None else build_key_pushdown_filter(only, only.columns[0])
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else semi_join_null_safe(df.filter(pushdown_filter), only, only.columns)
            )

        df = filter_by_keys(self._scan(parts))
        if not self.keys or len(parts) == 1:
            return df
        latest_df = (
            filter_by_keys(self._scan(parts[1:]))
            .groupBy(*self.keys)
            .agg(*named_columns(_newest="max(_version)"))
        )
        return join_null_safe(
            df, latest_df, self.keys, "anti", also="_version < _newest"
        )

    def _scan(self, parts: Sequence[_VersionListing]) -> DataFrame:
        self._schema = (
            self._schema or read_table(self.spark, self._path(parts[-1])).schema
        )
        return self.spark.read.schema(self._schema).parquet(*map(self._path, parts))

    def _path(self, part: _VersionListing) -> str:
        return f"{self.folder}/{part.first:010d}-{part.last:010d}"


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter("NOT _is_removal").drop("_version", "_is_removal")
