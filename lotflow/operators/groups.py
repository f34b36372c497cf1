"""Handle data skew by separating groups that fit in one task from those that don't.

One item, branch or lot may account for a large share of all rows. Operations that need a group's rows
colocated therefore use two equivalent code paths: small groups are processed whole, many per task,
and large groups are split into blocks that are distributed across the cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr
from pyspark.sql.types import StructType

from lotflow.functions.columns import with_columns, quoted, sort_keys
from lotflow.kernels.batches import solve_groups, unbundled
from lotflow.operators.joins import join_null_safe
from lotflow.session import max_group_rows, task_count
from lotflow.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Expected number of sampled rows for a group at the size limit when detecting large groups.
_SAMPLE_ROWS_AT_LIMIT = 1_000

# Maximum number of large-group keys to collect to the driver.
_MAX_INLINE_KEYS = 1_000

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Groups:
    """A DataFrame split into small and large groups. `large` is None if no group is large.

    `large_rows` is the estimated total row count of the large groups. It only affects parallelism.
    """

    keys: Sequence[str]
    small: DataFrame
    large: DataFrame | None = None
    large_rows: float = math.inf

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], weight: int = 1) -> "Groups":
        """Split rows into small and large groups by `keys`. This runs one job over the key columns.

        Sizes are estimated from a sample. The estimate only selects each group's code path; no rows are dropped.
        Each row counts `weight` times, for operations that cost far more per row than a scan.
        """
        limit = max(1, max_group_rows(rows.sparkSession) // weight)
        sample_fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
        sample_counts = (
            rows.selectExpr(*keys)
            .sample(sample_fraction, seed=0)
            .groupBy(*keys)
            .count()
        )
        large_counts = pin_keys(
            sample_counts.filter(f"count > {round(limit * sample_fraction)}")
        )
        if large_counts is None:
            return cls(keys, rows)
        small, large = (
            join_null_safe(rows, large_counts.drop("count"), keys, how)
            for how in ("anti", "semi")
        )
        return cls(
            keys,
            small,
            large,
            large_counts.selectExpr("sum(count)").first()[0] * weight / sample_fraction,
        )

    def map(
        self, transform: Transform, large_transform: Transform | None = None
    ) -> "Groups":
        """Apply `transform` to all groups. If given, `large_transform` replaces it for the large groups."""
        small = transform(self.small)
        return replace(
            self,
            small=small,
            large=(
                None
                if self.large is None
                else (large_transform or transform)(self.large)
            ),
        )

    def rows(self) -> DataFrame:
        """Union the small and large groups into one DataFrame."""
        return self.small if self.large is None else self.small.unionByName(self.large)


def pin_keys(keys: DataFrame) -> DataFrame | None:
    """Evaluate the large-group keys once, so that both code paths see the same set. Return None if it is empty.

    A small key set is broadcast, and a larger one is materialized.
    """
    key_rows = keys.take(_MAX_INLINE_KEYS + 1)
    if len(key_rows) > _MAX_INLINE_KEYS:
        return materialize(keys)
    if not key_rows:
        return None
    key_table = pa.Table.from_pylist([row.asDict(recursive=True) for row in key_rows])
    return broadcast(keys.sparkSession.createDataFrame(key_table, keys.schema))


def in_blocks(
    rows: DataFrame, order: Sequence[str], spark: SparkSession | None = None
) -> DataFrame:
    """Sort rows globally and split them into blocks that each fit in a task.

    Adds `turn`, a sequence number that increases with `order` and is contiguous within a block, and `block`,
    the first `turn` in the row's block. The result is materialized, so that every reader sees the same IDs.
    It is partitioned for and read back in the `spark` session, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    # Break ties by input partition ID, so that large runs of duplicates are also split across partitions.
    keys = sort_keys([*order, "origin"])
    partitioned = with_columns(rows, origin="spark_partition_id()").repartitionByRange(
        task_count(spark), *keys
    )
    numbered = with_columns(
        partitioned.sortWithinPartitions(*keys), turn="monotonically_increasing_id()"
    ).drop("origin")
    return materialize(
        with_columns(
            numbered,
            block=f"turn - turn % {_IDS_PER_PARTITION} % {max_group_rows(spark)}",
        ),
        spark,
    )


def repartition_blocks(rows: DataFrame) -> DataFrame:
    """Colocate rows by `block` and `share`, assigning each combination to a partition round-robin.

    Hash partitioning works for many blocks, but with about one per task, some tasks get three and others none.
    """
    spark = rows.sparkSession
    partition_expr = f"block div {_IDS_PER_PARTITION} + block % {_IDS_PER_PARTITION} div {max_group_rows(spark)} + share"
    return rows.repartitionById(
        task_count(spark), expr(f"int({partition_expr})")
    ).sortWithinPartitions("block", "share")


def map_in_arrow_packed(
    rows: DataFrame,
    solve: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with less serialization overhead for rows with many small columns.

    Spark computes the size of every column in a batch after appending each row, which costs more than the append.
    String columns are therefore packed into one array and doubles into another, then unpacked before `solve` runs.
    """
    packed_types = ("string", "double")
    column_groups = [
        names
        for packed_type in packed_types
        if (names := [name for name, dtype in rows.dtypes if dtype == packed_type])
    ]
    column_groups += [
        [name] for name, dtype in rows.dtypes if dtype not in packed_types
    ]
    packed_columns = (
        (
            array(*map(quoted, names)).alias(names[0])
            if len(names) > 1
            else quoted(names[0])
        )
        for names in column_groups
    )
    return rows.select(*packed_columns).mapInArrow(
        partial(unbundled, solve, column_groups, rows.columns), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    solve: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    order: Sequence[str] = (),
    unread: Iterable[str] = (),
    number: str | None = None,
    bundled: bool = False,
) -> DataFrame:
    """Run a kernel over groups of bounded size, each sorted by `order`.

    Unlike `applyInArrow`, each call receives thousands of rows from many complete groups, which matters
    when most groups are tiny. Rows that are already partitioned by `keys` are not shuffled again.
    The columns in `unread` are dropped after the sort to avoid converting them to Arrow.
    Groups are hash-partitioned, or assigned round-robin if `number` is a SQL expression for the group index.
    Set `bundled` to reduce serialization cost for rows with many small columns; see `map_in_arrow_packed`.
    """
    num_partitions = task_count(rows.sparkSession)
    if number:
        partitioned = rows.repartitionById(
            num_partitions, expr(f"int(pmod({number}, {num_partitions}))")
        )
    else:
        partitioned = rows.repartition(num_partitions, *keys)
    sorted_rows = partitioned.sortWithinPartitions(*keys, *sort_keys(order)).drop(
        *unread
    )
    solve_batches = partial(solve_groups, solve, keys)
    return (
        map_in_arrow_packed(sorted_rows, solve_batches, schema)
        if bundled
        else sorted_rows.mapInArrow(solve_batches, schema)
    )
