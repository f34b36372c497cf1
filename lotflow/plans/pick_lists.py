"""Export each source branch's moves as a CSV pick list, grouped into one shipment per destination."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns
from lotflow.operators.groups import Groups
from lotflow.operators.joins import join_summary
from lotflow.operators.scans import with_group_row_number
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import ITEM_KEY, MOVE_QTY, ROUTE_KEY
from lotflow.session import task_count
from lotflow.sources.extracts import CSV_DIALECT, load_extracts, read_csv
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import EXTRACT_DATE, create_overwrite_writer

# Sort by location first to match the pickers' path through the warehouse.
_PICK_PATH_ORDER = ["inventory_location_code", *ITEM_KEY, "lot_number"]


def build_pick_lines(moves: DataFrame) -> DataFrame:
    """Number each shipment's moves in pick path order, and add the shipment totals to every line."""
    shipment_totals = moves.groupBy(*ROUTE_KEY).agg(
        *named_columns(shipment_lines="count(*)", shipment_qty=f"sum({MOVE_QTY})")
    )
    pick_lines = with_group_row_number(
        Groups.of(moves, ROUTE_KEY), _PICK_PATH_ORDER, "line_no"
    ).rows()
    return join_summary(pick_lines, shipment_totals, ROUTE_KEY).selectExpr(
        *ROUTE_KEY,
        "line_no",
        *_PICK_PATH_ORDER,
        f"{MOVE_QTY} AS pick_qty",
        f"{MOVE_QTY} * unit_cost_pmar_amount AS line_value",
        "shipment_lines",
        "shipment_qty",
    )


def export_pick_lists(pick_lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with CSV files partitioned by source branch, and return the lines read back.

    Partition directories use the URL-encoded branch code, and the files retain the original code.
    Large branches are written by several tasks; reading their files in name order preserves the sort order.
    """
    spark = pick_lines.sparkSession
    sort_columns = ["branch", "destination_branch", "line_no"]
    partitioned_lines = with_columns(
        pick_lines, branch="url_encode(source_branch)"
    ).repartitionByRange(task_count(spark), *sort_columns)
    writer = create_overwrite_writer(
        partitioned_lines.sortWithinPartitions(*sort_columns), output_dir
    ).partitionBy("branch")
    writer.options(**CSV_DIALECT, partitionOverwriteMode="static").csv(output_dir)
    return read_csv(spark, output_dir, pick_lines.schema)


def pick_list_export(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Export the guarded plan as one pick list per source branch."""
    moves = materialize(
        compute_guarded_moves(
            load_extracts(spark, data_dir), run_date, "unit_cost_pmar_amount"
        )
    )
    return export_pick_lists(
        build_pick_lines(moves), new_scratch_path(spark, "pick-lists")
    )
