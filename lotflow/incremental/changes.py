"""Merge a change feed into a stored extract.

Conflicts are resolved by last-write-wins on `changed_at` and then `change_id`, regardless of arrival
order. Each stored row records the change that produced it, and deleted keys keep a tombstone. Batches
can therefore be replayed or arrive out of order, and a stale upsert never restores a deleted key.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import named_columns
from lotflow.functions.parsing import cast_columns
from lotflow.operators.candidates import with_feasible_quantity
from lotflow.operators.joins import join_null_safe
from lotflow.schema import (
    DEMAND_VALUE_COLUMNS,
    LOT_KEY,
    POSITION_KEY,
    SUPPLY_VALUE_COLUMNS,
)
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.scratch import new_scratch_path
from lotflow.sources.tables import load


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: str
) -> DataFrame:
    """Return the latest row per key by `order`, with `totals` aggregated over all of the key's rows.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = ", ".join(name for name in df.columns if name not in (*keys, *totals))
    latest = df.groupBy(*keys).agg(
        *named_columns(
            newest=f"max_by(struct({value_cols}), struct({', '.join(order)}))", **totals
        )
    )
    return latest.selectExpr(*keys, "newest.*", *totals)


def split_into_batches(
    df: DataFrame, order_expr: str = "unix_seconds(received_at)", count: int = 2
) -> list[DataFrame]:
    """Split a DataFrame into `count` batches of roughly equal size, ordered by a numeric SQL expression."""
    percentiles = ", ".join(str(i / count) for i in range(count))
    boundaries = (
        df.selectExpr(
            f"approx_percentile({order_expr}, array({percentiles}), 100)"
        ).first()[0]
        or [0] * count
    )
    predicates = [
        "true",
        *(f"{order_expr} > {boundary}" for boundary in boundaries[1:]),
        "false",
    ]
    return [
        df.filter(f"{lower} AND NOT ({upper})") for lower, upper in pairwise(predicates)
    ]


class MergedExtract:
    """An extract stored in `folder`, whose `value_cols` are updated by merging changes on `keys`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        value_cols: Sequence[str],
    ):
        self.table = KeyedTable(spark, folder, keys)
        self.keys = keys
        self.values = value_cols

    @classmethod
    def of_supply(cls, spark: SparkSession, folder: str) -> "MergedExtract":
        """Create a supply extract keyed by lot."""
        return cls(spark, folder, LOT_KEY, SUPPLY_VALUE_COLUMNS)

    @classmethod
    def of_demand(cls, spark: SparkSession, folder: str) -> "MergedExtract":
        """Create a demand extract keyed by position."""
        return cls(spark, folder, POSITION_KEY, DEMAND_VALUE_COLUMNS)

    def start(self, extract: DataFrame) -> None:
        """Write the initial snapshot as version 0. Any change takes precedence over its rows."""
        metadata_exprs = [
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
            "false AS is_deleted",
        ]
        self.table.write(0, self._typed(extract, metadata_exprs))

    def merge(self, version: int, changes: DataFrame) -> DataFrame:
        """Merge a batch of changes as `version`, and return the rows that were actually applied."""
        incoming = self._typed(
            changes, ["changed_at", "change_id", "change_type = 'delete' AS is_deleted"]
        )
        # A key's stored changes only get newer, so superseded rows filter out nothing that the latest row wouldn't.
        applied = self.table.written(before=version, near=incoming).filter(
            "change_id IS NOT NULL"
        )
        newer_changes = join_null_safe(
            get_latest_per_key(incoming, self.keys, ["changed_at", "change_id"]),
            applied.selectExpr(*self.keys, "struct(changed_at, change_id) AS applied"),
            self.keys,
            "anti",
            also="applied >= struct(changed_at, change_id)",
        )
        return self.table.write(version, newer_changes)

    def rows(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, each with the `change_id` that produced it; see `KeyedTable.read`."""
        return (
            self.table.read(only=only)
            .filter("NOT is_deleted")
            .selectExpr(*self.keys, *self.values, "change_id")
        )

    def _typed(self, df: DataFrame, metadata_exprs: Sequence[str]) -> DataFrame:
        return cast_columns(
            df.selectExpr(*self.keys, *self.values, *metadata_exprs),
            dict.fromkeys(self.values, "double"),
        )


def supply_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lot changes into the stored supply instead of reloading it, and return the table.

    The changes are applied in two batches. The first is then replayed, which is a no-op.
    """
    supply = MergedExtract.of_supply(spark, new_scratch_path(spark, "supply"))
    supply.start(load(spark, data_dir, "supply_lots"))
    first_batch, second_batch = split_into_batches(
        load(spark, data_dir, "supply_changes")
    )
    for version, changes in enumerate(
        [first_batch, second_batch, first_batch], start=1
    ):
        supply.merge(version, changes)
    return with_feasible_quantity(supply.rows()).selectExpr(
        "* EXCEPT (change_id)", "change_id AS last_change_id"
    )
