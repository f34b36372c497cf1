"""Standard and guarded planning jobs for a data directory, and their diagnostic views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns
from lotflow.kernels.ledgers import RANK, Ledger
from lotflow.operators.candidates import (
    CandidateOptions,
    build_model,
    build_planning_model,
)
from lotflow.operators.capacities import resolve_capacities
from lotflow.operators.groups import Groups
from lotflow.operators.moves import (
    GUARDED_RULES,
    LEDGER_KEY,
    STANDARD_RULES,
    allocate_candidates,
    explode_by_ledger,
    choose_moves,
    rank_candidates,
)
from lotflow.operators.report import MOVE_COUNT
from lotflow.plans.run import (
    TransferRun,
    run_transfers,
    store_moves,
    store_prepared_supply,
)
from lotflow.schema import MOVE_KEY, MOVE_QTY
from lotflow.sources.extracts import (
    Extracts,
    export_extract,
    export_extracts,
    load_extracts,
)
from lotflow.sources.scratch import new_scratch_path
from lotflow.sources.tables import EXTRACT_DATE, load_raw_table, read_table, write_table

# The review sheet columns that a planner checks first.
SHEET_SUMMARY_COLUMNS = [
    "source_sku_number",
    "source_branch_code",
    "source_lot_number",
    "source_inventory_location_code",
    "destination_branch_code",
    "source_days_to_dnsa",
    "source_candidate_score",
    "active_lane_flag",
    "destination_candidate_score_adjusted",
    "sku_source",
    MOVE_QTY,
    MOVE_COUNT,
]


def load_model(spark: SparkSession, data_dir: str, run_date: date) -> Groups:
    """Build the full model table from `data_dir`, for jobs that count or rank its rows."""
    return build_model(load_extracts(spark, data_dir), CandidateOptions(run_date))


def compute_guarded_moves(
    extracts: Extracts, run_date: date, *extra_columns: str
) -> DataFrame:
    """Return the guarded plan's move keys and quantities, with any `extra_columns` from the model."""
    return choose_moves(
        build_planning_model(extracts, run_date),
        GUARDED_RULES,
        [*MOVE_KEY, MOVE_QTY, *extra_columns],
    )


def create_run_from_csv(
    spark: SparkSession, data_dir: str, run_date: date
) -> TransferRun:
    """Export the extracts in `data_dir` to CSV, and return an unstarted run over them with a new output directory."""
    scratch_dir = new_scratch_path(spark, "run")
    inputs = export_extracts(spark, data_dir, f"{scratch_dir}/extracts")
    return TransferRun(
        spark, inputs, f"{scratch_dir}/tables", CandidateOptions(run_date)
    )


def prepare_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supply extract via CSV, add each lot's movable quantity, and write the table."""
    scratch_dir = new_scratch_path(spark, "supply")
    extract = export_extract(
        load_raw_table(spark, data_dir, "supply_lots"), f"{scratch_dir}/extract"
    )
    return store_prepared_supply(spark, extract, f"{scratch_dir}/prepared_supply")


def build_candidate_tables(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Run the first stage from CSV extracts, and return the stored model table."""
    run = create_run_from_csv(spark, data_dir, run_date)
    run.store_candidates()
    return read_table(spark, run.path("model"))


def plan_moves(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Run the second stage on a stored model table, and return the stored moves."""
    scratch_dir = new_scratch_path(spark, "plan")
    write_table(load_model(spark, data_dir, run_date).rows(), f"{scratch_dir}/model")
    return store_moves(spark, f"{scratch_dir}/model", f"{scratch_dir}/moves")


def plan_moves_guarded(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Write a feasible plan, clamping negative capacities to 0 so that allocation can't create stock."""
    moves = choose_moves(
        build_planning_model(load_extracts(spark, data_dir), run_date), GUARDED_RULES
    )
    return write_table(moves, new_scratch_path(spark, "moves"))


def transfer_run_end_to_end(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Run all three stages from CSV extracts, and return the main columns of the review sheet."""
    scratch_dir = new_scratch_path(spark, "run")
    inputs = export_extracts(spark, data_dir, f"{scratch_dir}/extracts")
    return run_transfers(spark, inputs, f"{scratch_dir}/tables", run_date).selectExpr(
        *SHEET_SUMMARY_COLUMNS
    )


def transfer_run_totals(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Write a run's tables, and return control totals for each of them."""
    run = create_run_from_csv(spark, data_dir, run_date)
    run.store_candidates()
    run.store_moves()
    return run.table_totals()


def ranked_candidates(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return all candidates, zero-filled and ranked in allocation order within each item."""
    return rank_candidates(load_model(spark, data_dir, run_date))


def starting_capacities(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return each lot, source and destination's initial capacity, and the number of values the extracts report for it."""
    ledger_entries = explode_by_ledger(
        rank_candidates(build_planning_model(load_extracts(spark, data_dir), run_date)),
        [RANK],
        stated=lambda ledger: ledger.stated,
        opening=lambda ledger: ledger.opening,
    )
    return resolve_capacities(
        ledger_entries, Ledger("any", LEDGER_KEY, "stated", "opening")
    )


def allocation_trace(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Trace the standard plan, showing the capacities available to each candidate and which one limited it."""
    remaining_columns = {
        ledger.name: f"{ledger.name}_left" for ledger in STANDARD_RULES.ledgers
    }
    columns = [*MOVE_KEY, RANK, *remaining_columns.values(), MOVE_QTY]
    when_clauses = " ".join(
        f"WHEN {column} THEN '{name}'" for name, column in remaining_columns.items()
    )
    trace = allocate_candidates(
        load_model(spark, data_dir, run_date), STANDARD_RULES, columns
    )
    return with_columns(trace, limited_by=f"CASE {MOVE_QTY} {when_clauses} END")
