"""Streaming jobs that maintain the stock and usage tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotflow.functions.calendar import week_start
from lotflow.functions.columns import named_columns
from lotflow.incremental.changes import get_latest_per_key
from lotflow.operators.candidates import prepare_lots
from lotflow.schema import LOT_KEY, POSITION_KEY
from lotflow.session import run_concurrently
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.supply_files import (
    QUARANTINE_COLUMNS,
    REQUIRED_COLUMNS,
    parse_lines,
)
from lotflow.streaming.runner import (
    deduplicate_stream,
    create_merge_sink,
    replay,
    create_upsert_sink,
)

FILE_LINE_KEY = ["file_id", "line_no"]
POSITION_WEEK_KEY = [*POSITION_KEY, "week_start"]


def load_supply_files(
    lines: DataFrame, lots: KeyedTable, quarantine: KeyedTable
) -> DataStreamWriter:
    """Upsert the latest valid line for each lot into `lots` and write invalid lines to `quarantine`.

    Each file must arrive in full. A late-arriving older file adds to `line_count` but does not overwrite newer data.
    """

    def merge_batch(version: int, batch: DataFrame) -> None:
        parsed = materialize(parse_lines(batch))
        valid_lines = parsed.dropna(subset=POSITION_KEY).selectExpr(
            *REQUIRED_COLUMNS, *FILE_LINE_KEY, "1L AS line_count"
        )
        combined_lines = lots.together_with(valid_lines, LOT_KEY, before=version)
        run_concurrently(
            batch.sparkSession,
            lambda: lots.write(
                version,
                get_latest_per_key(
                    combined_lines, LOT_KEY, FILE_LINE_KEY, line_count="sum(line_count)"
                ),
            ),
            lambda: quarantine.write(
                version, parsed.filter("status <> 'ok'").selectExpr(*QUARANTINE_COLUMNS)
            ),
        )

    return create_merge_sink(lines, merge_batch, lots, quarantine)


def track_branch_stock(
    changes: DataFrame,
    lots: KeyedTable,
    totals: KeyedTable,
    repeats_within: str | None = None,
) -> DataStreamWriter:
    """Maintain each lot's latest state in `lots` and the current stock per position in `totals`."""
    state_fields = "change_type <> 'delete' AS is_live, net_available_after_unallocated_so AS qty, days_to_dnsa AS days"
    changed_lots = (
        deduplicate_stream(
            prepare_lots(changes).dropna(subset=POSITION_KEY),
            "change_id",
            repeats_within,
        )
        .groupBy(*LOT_KEY)
        .agg(
            *named_columns(
                latest=f"max_by(struct({state_fields}), struct(changed_at, change_id))",
                change_count="count(*)",
                last_changed_at="max(changed_at)",
            )
        )
    )

    def merge_batch(version: int, batch: DataFrame) -> None:
        latest_lots = get_latest_per_key(
            lots.together_with(batch, POSITION_KEY, before=version),
            LOT_KEY,
            ["change_count"],
        )
        position_totals = latest_lots.groupBy(*POSITION_KEY).agg(
            *named_columns(
                live_lots="count_if(latest.is_live)",
                net_qty="coalesce(sum(latest.qty) FILTER (WHERE latest.is_live), 0)",
                least_days="min(latest.days) FILTER (WHERE latest.is_live)",
                change_count="sum(change_count)",
                last_changed_at="max(last_changed_at)",
            )
        )
        run_concurrently(
            lots.spark,
            lambda: lots.write(version, batch),
            lambda: totals.write(version, position_totals),
        )

    return create_merge_sink(changed_lots, merge_batch, lots, totals).outputMode(
        "update"
    )


def track_weekly_usage(
    transactions: DataFrame, weeks: KeyedTable, repeats_within: str | None = None
) -> DataStreamWriter:
    """Maintain usage and return totals per position and UTC week in `weeks`. Late rows update their event-time week."""
    changed_weeks = (
        deduplicate_stream(
            transactions.dropna(subset=[*POSITION_KEY, "quantity"]),
            "txn_id",
            repeats_within,
        )
        .groupBy(*POSITION_KEY, *named_columns(week_start=week_start("used_at")))
        .agg(
            *named_columns(
                txn_count="count(*)",
                used_qty="sum(IF(quantity > 0, quantity, 0D))",
                returned_qty="sum(IF(quantity < 0, -quantity, 0D))",
            )
        )
    )
    return create_upsert_sink(changed_weeks, weeks).outputMode("update")


def stream_supply_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest branch supply files as they arrive and return the latest line for each lot."""
    output_dir = new_scratch_path(spark, "supply-files")
    lots = KeyedTable(spark, f"{output_dir}/lots", LOT_KEY)
    quarantine = KeyedTable(spark, f"{output_dir}/quarantine")
    job = partial(load_supply_files, lots=lots, quarantine=quarantine)
    replay(spark, data_dir, ["supply_file_lines"], job, arrival="file_id")
    return lots.read()


def stream_branch_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals of reported stock per item and branch, accounting for updates and deletes."""
    output_dir = new_scratch_path(spark, "branch-stock")
    lots = KeyedTable(spark, f"{output_dir}/lots", LOT_KEY)
    totals = KeyedTable(spark, f"{output_dir}/totals", POSITION_KEY)
    replay(
        spark,
        data_dir,
        ["supply_changes"],
        partial(track_branch_stock, lots=lots, totals=totals),
    )
    return totals.read()


def stream_weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction stream into weekly usage per item and branch."""
    weeks = KeyedTable(
        spark, new_scratch_path(spark, "weekly-usage"), POSITION_WEEK_KEY
    )
    replay(
        spark,
        data_dir,
        ["usage_transactions"],
        partial(track_weekly_usage, weeks=weeks),
    )
    return weeks.read()
