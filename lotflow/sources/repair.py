"""Normalize and deduplicate extracts so that each lot and need appears once and each position has one limit.

A padded or lowercase code is treated as a separate branch, which can even exchange stock with the
intended branch. Duplicate rows multiply candidates. Conflicting values resolve to the minimum, since
a plan that underestimates stock or capacity is still feasible.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import (
    with_columns,
    agg_each,
    named_columns,
    quoted,
    union_all,
)
from lotflow.operators.candidates import prepare_lots, prepare_needs
from lotflow.operators.joins import join_summary
from lotflow.schema import LOT_KEY, POSITION_KEY
from lotflow.session import run_concurrently
from lotflow.sources.extracts import ExtractError
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import load_raw_table, write_table

_NORMALIZED_CODE_EXPRS = {
    code: rf"translate(btrim({code}, ' \t'), '{ascii_lowercase}', '{ascii_uppercase}')"
    for code in ("sku_source", "branch_code")
}


def repair_extract(
    df: DataFrame, keys: Sequence[str], limit_col: str, path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the table at `path` with one row per normalized key, using the minimum `limit_col` per position.

    Rows with a null or empty key column overwrite the table at `quarantine_path`, unchanged except for an
    added `reason`. Returns the deduplicated rows with their `row_count` and `repaired_rows`. Raises
    `ExtractError` if the row counts of the two tables don't reconcile with the input.
    """
    missing_key_cases = " ".join(
        f"WHEN coalesce(string({_NORMALIZED_CODE_EXPRS.get(key, key)}), '') = '' THEN 'missing {key}'"
        for key in keys
    )
    reason = f"CASE {missing_key_cases} END"
    quarantined_df = write_table(
        with_columns(df.filter(f"{reason} IS NOT NULL"), reason=reason), quarantine_path
    )

    is_repaired = " OR ".join(
        f"{code} <> {normalized}" for code, normalized in _NORMALIZED_CODE_EXPRS.items()
    )
    min_exprs = {
        name: f"min({quoted(name)})" for name in df.columns if name not in keys
    }
    grouped = with_columns(
        df.filter(f"{reason} IS NULL"),
        is_repaired=is_repaired,
        **_NORMALIZED_CODE_EXPRS,
    ).groupBy(*keys)
    deduped_df = materialize(
        grouped.agg(
            *named_columns(
                **min_exprs, row_count="count(*)", repaired_rows="count_if(is_repaired)"
            )
        )
    )
    repaired_df = join_summary(
        deduped_df.drop(limit_col),
        deduped_df.groupBy(*POSITION_KEY).agg(*agg_each("min", limit_col)),
        POSITION_KEY,
    )
    written_df = write_table(repaired_df.select(*map(quoted, df.columns)), path)

    key_count, valid_row_count = deduped_df.selectExpr(
        "count(*)", "coalesce(sum(row_count), 0)"
    ).first()
    if (written_df.count(), valid_row_count + quarantined_df.count()) != (
        key_count,
        df.count(),
    ):
        raise ExtractError(
            f"{path} and {quarantine_path} don't account for every row of their extract"
        )
    return repaired_df


def write_repaired_extracts(
    supply: DataFrame, demand: DataFrame, output_dir: str
) -> DataFrame:
    """Repair both extracts, write them to `output_dir`, and return a per-key repair report."""

    def repair_table(
        name: str, df: DataFrame, keys: Sequence[str], limit_col: str, *extra_cols: str
    ) -> DataFrame:
        repaired_df = repair_extract(
            df,
            keys,
            limit_col,
            f"{output_dir}/{name}.parquet",
            f"{output_dir}/quarantine/{name}",
        )
        report_cols = [
            "row_count",
            "repaired_rows",
            "candidate_score",
            *extra_cols,
            f"{limit_col} AS position_limit",
        ]
        return repaired_df.selectExpr(f"'{name}' AS table_name", *keys, *report_cols)

    lots_df = prepare_lots(supply).select(*map(quoted, supply.columns))
    needs_df = prepare_needs(demand)
    return union_all(
        run_concurrently(
            supply.sparkSession,
            lambda: repair_table(
                "supply_lots",
                lots_df,
                LOT_KEY,
                "max_available_to_move",
                "net_available_after_unallocated_so",
            ),
            lambda: repair_table(
                "branch_demand", needs_df, POSITION_KEY, "max_available_to_receive"
            ),
        )
    )


def repair_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase key codes, deduplicate rows, and write extracts that are ready for planning."""
    supply, demand = (
        load_raw_table(spark, data_dir, name)
        for name in ("supply_lots", "branch_demand")
    )
    return write_repaired_extracts(supply, demand, new_scratch_path(spark, "repaired"))
