"""Streaming jobs that detect transfer opportunities in supply and demand changes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotflow.functions.calendar import MICROS_PER_HOUR, period_number
from lotflow.functions.columns import with_columns
from lotflow.operators.candidates import (
    CandidateOptions,
    make_candidate_builder,
    model_table,
    prepare_lots,
    prepare_needs,
)
from lotflow.operators.joins import semi_join_with_pushdown
from lotflow.schema import DEMAND_VALUE_COLUMNS, ITEM_KEY, POSITION_KEY
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import EXTRACT_DATE, load
from lotflow.streaming.runner import (
    deduplicate_stream,
    create_merge_sink,
    replay,
    create_upsert_sink,
    deduplicate_locally_if_enabled,
)


def append_candidates(
    changes: DataFrame,
    demand: DataFrame,
    lanes: DataFrame,
    options: CandidateOptions,
    candidates: KeyedTable,
    repeats_within: str | None = None,
) -> DataStreamWriter:
    """Treat each lot upsert as a supply row and append its scored candidates to `candidates`.

    Demand and lanes are prepared once, when the job is created. Each micro-batch reads only the demand for its items.
    """
    sorted_demand = materialize(
        demand.selectExpr(*POSITION_KEY, *DEMAND_VALUE_COLUMNS).sortWithinPartitions(
            *ITEM_KEY
        )
    )
    build_candidates = make_candidate_builder(lanes, options)
    lineage_columns = [
        "source_change_id AS change_id",
        "source_changed_at AS changed_at",
    ]

    def merge_batch(version: int, batch: DataFrame) -> None:
        scored = build_candidates(
            batch, semi_join_with_pushdown(sorted_demand, batch, ITEM_KEY)
        ).rows()
        candidates.write(version, model_table(scored, *lineage_columns))

    upserts = deduplicate_stream(
        changes.filter("change_type <> 'delete'"), "change_id", repeats_within
    )
    return create_merge_sink(upserts, merge_batch, candidates)


def join_supply_and_demand_streams(
    supply_changes: DataFrame,
    demand_changes: DataFrame,
    salts: int,
    hours: int = 6,
    late_within: str | None = None,
) -> DataFrame:
    """Join supply and demand changes for the same item at different branches, at most `hours` apart.

    The join key includes a time bucket, so each row is compared with a few hours of its item's changes
    rather than the full history. To reduce skew, each bucket's supply rows are salted across `salts` tasks.

    By default there is no watermark, so arbitrarily late rows still match. If the maximum delay is known,
    pass it as `late_within` (e.g. "10 days") to let Spark evict older state.
    """
    tolerance_micros = hours * MICROS_PER_HOUR

    def time_bucket_expr(offset_micros: int) -> str:
        return period_number(
            f"timestamp_micros(unix_micros(changed_at) + {offset_micros})",
            2 * tolerance_micros,
        )

    def prepare_upserts(changes: DataFrame, quantity_column: str) -> DataFrame:
        upserts = changes.filter(
            f"change_type <> 'delete' AND {quantity_column} > 0"
        ).dropna(subset=POSITION_KEY)
        upserts = deduplicate_locally_if_enabled(
            upserts.selectExpr(
                "change_id", "changed_at", *POSITION_KEY, quantity_column
            ),
            "change_id",
        )
        if late_within:
            upserts = upserts.withWatermark("changed_at", late_within)
        return upserts.dropDuplicates(["change_id", "changed_at"])

    supply = prepare_upserts(
        prepare_lots(supply_changes), "feasible_move_qty_row"
    ).selectExpr(
        *ITEM_KEY,
        "change_id AS supply_change_id",
        "branch_code AS source_branch",
        "changed_at AS offered_at",
        "feasible_move_qty_row AS offered_qty",
        f"{time_bucket_expr(0)} AS slot",
        f"int(pmod(xxhash64(change_id), {salts})) AS salt",
    )
    demand = prepare_upserts(
        prepare_needs(demand_changes), "max_available_to_receive"
    ).selectExpr(
        *ITEM_KEY,
        "change_id AS demand_change_id",
        "branch_code AS destination_branch",
        "changed_at AS asked_at",
        "max_available_to_receive AS asked_qty",
        f"explode(sequence({time_bucket_expr(-tolerance_micros)}, {time_bucket_expr(tolerance_micros)})) AS slot",
    )
    return (
        supply.join(
            with_columns(demand, salt=f"explode(sequence(0, {salts - 1}))"),
            [*ITEM_KEY, "slot", "salt"],
        )
        .filter("source_branch <> destination_branch")
        .filter(
            f"asked_at BETWEEN offered_at - INTERVAL {hours} HOURS AND offered_at + INTERVAL {hours} HOURS"
        )
        .selectExpr(
            "supply_change_id",
            "demand_change_id",
            *ITEM_KEY,
            "source_branch",
            "destination_branch",
            "greatest(offered_at, asked_at) AS matched_at",
            "least(offered_qty, asked_qty) AS possible_qty",
        )
    )


def append_matches(
    supply_changes: DataFrame,
    demand_changes: DataFrame,
    matches: KeyedTable,
    **options: int | str,
) -> DataStreamWriter:
    """Append each match to `matches` exactly once. `options` are passed to `join_supply_and_demand_streams`.

    `salts` defaults to 1: time buckets already spread a hot item across tasks, and each extra salt keeps
    another copy of every demand row in state. The state depends on the salt count, so the first value
    used is persisted in the table's settings.
    """
    salts = int(matches.setting("salts", str(options.pop("salts", 1))))
    return create_upsert_sink(
        join_supply_and_demand_streams(
            supply_changes, demand_changes, salts, **options
        ),
        matches,
    )


def stream_candidates(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Generate scored transfer candidates for each lot change as it arrives."""
    candidates = KeyedTable(spark, new_scratch_path(spark, "live-candidates"))
    job = partial(
        append_candidates,
        demand=load(spark, data_dir, "branch_demand"),
        lanes=load(spark, data_dir, "supply_lanes"),
        options=CandidateOptions(run_date),
        candidates=candidates,
    )
    replay(spark, data_dir, ["supply_changes"], job)
    return candidates.read()


def stream_supply_need_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match supply and demand for the same item reported by different branches within six hours of each other."""
    matches = KeyedTable(spark, new_scratch_path(spark, "matches"))
    replay(
        spark,
        data_dir,
        ["supply_changes", "demand_changes"],
        partial(append_matches, matches=matches),
    )
    return matches.read()
