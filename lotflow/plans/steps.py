"""Jobs that expose the intermediate output of each pipeline step for a data directory.

Use them to find the step at which a row was modified, duplicated or dropped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import quoted, union_all
from lotflow.kernels.ledgers import RANK
from lotflow.operators import candidates, lanes, moves, report
from lotflow.operators.candidates import CandidateOptions
from lotflow.operators.capacities import resolve_capacities
from lotflow.plans.standard import load_model, ranked_candidates
from lotflow.schema import ITEM_KEY, LANE_KEY, LOT_KEY, MOVE_KEY, SUPPLY_VALUE_COLUMNS
from lotflow.sources.extracts import EXTRACT_TABLES, load_extracts
from lotflow.sources.tables import EXTRACT_DATE, load, load_raw_table

_PAIR_KEY = [
    *ITEM_KEY,
    "source_branch_code",
    "source_lot_number",
    "source_inventory_location_code",
    "destination_branch_code",
]


def supply_from_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw supply extract."""
    return load_raw_table(spark, data_dir, "supply_lots")


def extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the three extracts, in order, with their non-null counts."""
    column_profiles = []
    for table in EXTRACT_TABLES:
        df = load_raw_table(spark, data_dir, table)
        non_null_counts = df.selectExpr(
            *(f"count({quoted(name)}) AS {quoted(name)}" for name in df.columns)
        )
        profile = non_null_counts.unpivot([], None, "column_name", "filled_rows")
        column_profiles.append(profile.selectExpr(f"'{table}' AS table_name", "*"))
    return union_all(column_profiles)


def feasible_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's planning values and feasible move quantity."""
    return candidates.prepare_lots(
        load(spark, data_dir, "supply_lots").selectExpr(*LOT_KEY, *SUPPLY_VALUE_COLUMNS)
    )


def trimmed_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lane rows with codes trimmed and dates parsed."""
    return lanes.clean_lanes(load(spark, data_dir, "supply_lanes"))


def complete_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lane rows that have both endpoints and a start date."""
    return lanes.drop_incomplete(trimmed_lanes(spark, data_dir))


def distinct_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complete lane periods."""
    return lanes.distinct_lanes(complete_lanes(spark, data_dir))


def active_lanes(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the lane periods active on the run date."""
    return lanes.active_periods(load(spark, data_dir, "supply_lanes"), run_date)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lot to the demand for its item at every other branch, before the lane join."""
    supply, demand, _ = load_extracts(spark, data_dir).for_planning()
    return candidates.pair_candidates(
        candidates.prepare_lots(supply), candidates.prepare_needs(demand)
    ).rows()


def scored_candidates(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return candidates with all lot, demand and lane columns, the lane flag and the adjusted score."""
    return candidates.build_candidates(
        load_extracts(spark, data_dir), CandidateOptions(run_date)
    ).rows()


def pair_lanes(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return each candidate pair with its active lane periods, or nulls if it has none."""
    return scored_candidates(spark, data_dir, run_date).selectExpr(
        *_PAIR_KEY, *LANE_KEY, "effective_from", "effective_thru"
    )


def lane_flags(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return each candidate's active lane flag."""
    return scored_candidates(spark, data_dir, run_date).selectExpr(
        *_PAIR_KEY, "active_lane_flag"
    )


def adjusted_scores(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return each candidate's destination score before and after the lane bonus."""
    score_columns = [
        "destination_candidate_score",
        "active_lane_flag",
        "destination_candidate_score_adjusted",
    ]
    return scored_candidates(spark, data_dir, run_date).selectExpr(
        *_PAIR_KEY, *score_columns
    )


def model_rows(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Build the model table without writing it."""
    return load_model(spark, data_dir, run_date).rows()


def analysis_rows(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Build the analysis table without writing it."""
    return candidates.build_analysis_table(scored_candidates(spark, data_dir, run_date))


def zero_filled_model(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the model table with missing numeric planning values filled with 0."""
    return moves.coerce_numeric(model_rows(spark, data_dir, run_date))


def priority_order(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return each candidate's rank and its three main sort keys."""
    sort_keys = [
        "days_to_dnsa",
        "source_candidate_score",
        "destination_candidate_score_adjusted",
    ]
    return ranked_candidates(spark, data_dir, run_date).selectExpr(
        *MOVE_KEY, *sort_keys, RANK
    )


def lot_capacities(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return each lot's initial capacity."""
    return resolve_capacities(
        ranked_candidates(spark, data_dir, run_date), moves.LOT_LEDGER
    )


def source_capacities(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the outbound capacity per source branch and item, across all lots."""
    return resolve_capacities(
        ranked_candidates(spark, data_dir, run_date), moves.SOURCE_LEDGER
    )


def destination_capacities(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the inbound capacity per destination branch and item, across all sources."""
    return resolve_capacities(
        ranked_candidates(spark, data_dir, run_date), moves.DESTINATION_LEDGER
    )


def allocated_candidates(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return each candidate's allocation under the standard plan, including zero and negative quantities."""
    return moves.allocate_candidates(load_model(spark, data_dir, run_date))


def chosen_candidates(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the candidates with a positive allocation."""
    return moves.filter_positive_moves(allocated_candidates(spark, data_dir, run_date))


def candidates_with_moves(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the analysis table enriched with each candidate's move."""
    return report.attached_of_extracts(load_extracts(spark, data_dir), run_date)


def candidates_with_move_counts(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return candidates with their moves and the move count per SKU and source branch."""
    enriched_candidates = report.attached_of_extracts(
        load_extracts(spark, data_dir), run_date, for_counting=True
    )
    return report.with_move_count(enriched_candidates)


def move_report(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Build the full review report: all candidates for each SKU and source branch with at least one move."""
    return report.report_of_extracts(load_extracts(spark, data_dir), run_date)


def shipping_candidates(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the candidates in the review report, with their quantity and their source's move count."""
    columns = [
        "source_sku_number",
        *_PAIR_KEY[len(ITEM_KEY) :],
        "optimized_move_qty",
        report.MOVE_COUNT,
    ]
    return report.keep_shipping_groups(
        candidates_with_move_counts(spark, data_dir, run_date)
    ).selectExpr(*columns)
