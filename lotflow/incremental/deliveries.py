"""Derive a change feed by diffing two full snapshots, for source systems without change data capture (CDC)."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.functions.csv_fields import CsvDialect
from lotflow.functions.parsing import cast_columns
from lotflow.operators.joins import join_null_safe
from lotflow.schema import (
    DEMAND_VALUE_COLUMNS,
    LOT_KEY,
    POSITION_KEY,
    SUPPLY_VALUE_COLUMNS,
)
from lotflow.session import run_concurrently
from lotflow.sources.extracts import FileFormat, open_extract
from lotflow.sources.scratch import materialize, short_lived_steps
from lotflow.sources.tables import write_table

# For each extract in a delivery: its key columns and the value columns used in planning.
_DIFF_COLUMNS_BY_TABLE = {
    "supply_lots": (LOT_KEY, SUPPLY_VALUE_COLUMNS),
    "branch_demand": (POSITION_KEY, DEMAND_VALUE_COLUMNS),
}

FEED_COLUMNS = [
    "table_name",
    *LOT_KEY,
    "change_kind",
    "old_rows",
    *dict.fromkeys([*SUPPLY_VALUE_COLUMNS, *DEMAND_VALUE_COLUMNS]),
]


class Delivery(NamedTuple):
    """Paths to one day's supply and demand extracts."""

    supply: str
    demand: str


def compare_extracts(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, returning the new rows of every key whose `value_cols` or row count changed.

    Each row has its key's previous row count (`old_rows`) and a `change_kind` of insert or update. A
    removed key yields one delete row with null values. Values are compared numerically, and both key
    and value comparisons are null-safe.
    """
    old, new = (
        cast_columns(df.select(*keys, *value_cols), dict.fromkeys(value_cols, "double"))
        for df in (old, new)
    )
    combined = with_columns(old, old_rows="1L", new_rows="0L").union(
        with_columns(new, old_rows="0L", new_rows="1L")
    )
    row_counts = combined.groupBy(*keys, *value_cols).agg(
        *agg_each("sum", "old_rows", "new_rows")
    )
    change_kind_expr = "CASE 0 WHEN sum(old_rows) THEN 'insert' WHEN sum(new_rows) THEN 'delete' ELSE 'update' END"
    diff_aggs = named_columns(
        change_kind=f"IF(bool_or(old_rows <> new_rows), {change_kind_expr}, NULL)",
        old_rows="sum(old_rows)",
    )
    changed_keys = materialize(
        row_counts.groupBy(*keys).agg(*diff_aggs).filter("change_kind IS NOT NULL")
    )
    return union_all(
        [
            join_null_safe(new, changed_keys, keys),
            changed_keys.filter("change_kind = 'delete'"),
        ]
    )


def write_change_feed(
    spark: SparkSession,
    old: Delivery,
    new: Delivery,
    path: str,
    file_format: FileFormat = "csv",
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Overwrite the table at `path` with the changes to both extracts, tagged by `table_name`, and return it."""

    def diff_extract(table_name: str, *paths: str) -> DataFrame:
        keys, value_cols = _DIFF_COLUMNS_BY_TABLE[table_name]
        readers = [
            open_extract(
                spark, extract_path, [*keys, *value_cols], file_format, dialect
            )
            for extract_path in paths
        ]
        return with_columns(
            compare_extracts(*run_concurrently(spark, *readers), keys, value_cols),
            table_name=f"'{table_name}'",
        )

    with short_lived_steps(spark):
        diffs = run_concurrently(
            spark,
            *(
                partial(diff_extract, *args)
                for args in zip(_DIFF_COLUMNS_BY_TABLE, old, new)
            ),
        )
        return write_table(union_all(diffs).select(*FEED_COLUMNS), path)


def split_change_feed(feed: DataFrame, changed_at: datetime) -> list[DataFrame]:
    """Split a feed into the supply and demand changes expected by `LivePlan.apply`.

    `MergedExtract` keeps one row per changed key. If a key has several new rows, the highest hash breaks the tie.
    """
    timestamped = feed.withColumn("changed_at", lit(changed_at))
    changes = with_columns(
        timestamped,
        change_id="xxhash64(*)",
        change_type="IF(change_kind = 'delete', 'delete', 'upsert')",
    )
    return [
        changes.filter(f"table_name = '{table_name}'")
        for table_name in _DIFF_COLUMNS_BY_TABLE
    ]
