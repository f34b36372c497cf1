"""Ingest branch supply files, stored as one row per raw line: `file_id`, `line_no`, `line_text`.

Each file has its own header, so columns are resolved by name per file.
"""

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.functions.csv_fields import split_fields
from lotflow.functions.parsing import cast_columns
from lotflow.schema import LOT_KEY, SUPPLY_COLUMNS
from lotflow.session import run_concurrently
from lotflow.sources.extracts import repartition_if_underpartitioned
from lotflow.sources.scratch import new_scratch_path
from lotflow.sources.tables import load, write_table

LOT_VALUE_COLUMNS = [
    "unit_cost_pmar_amount",
    "dnsa_date",
    "days_to_dnsa",
    "net_available_after_unallocated_so",
    "candidate_score",
    "max_available_to_move",
]
REQUIRED_COLUMNS = [*LOT_KEY, *LOT_VALUE_COLUMNS]
QUARANTINE_COLUMNS = ["file_id", "line_no", "line_text", "status"]


def _normalized_name_expr(name_expr: str) -> str:
    return f"replace(lower({name_expr}), ' ', '_')"


def _parse_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the field count and required column positions for each file with a valid header."""
    names_expr = f"transform({split_fields('line_text')}, spelling -> {_normalized_name_expr('spelling')})"
    required_expr = "array(" + ", ".join(f"'{name}'" for name in REQUIRED_COLUMNS) + ")"
    # The explode stops the optimizer from inlining the split and re-evaluating it for each reference to `names`.
    headers_df = lines_df.filter("line_no = 1").selectExpr(
        "file_id", f"explode(array({names_expr})) AS names"
    )
    valid_df = headers_df.filter(
        f"forall({required_expr}, wanted -> size(filter(names, name -> name = wanted)) = 1)"
    )
    positions_expr = (
        f"transform({required_expr}, wanted -> int(array_position(names, wanted)))"
    )
    return valid_df.select(
        "file_id", *named_columns(width="size(names)", places=positions_expr)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a `status` and, if that is 'ok', typed supply columns.

    'bad_header' means the file's header is missing, has malformed quoting, or omits or duplicates a
    required column. 'bad_line' means malformed quoting or a field count that differs from the header's.
    Unparseable values become null without affecting the status.
    """
    data_df = with_columns(
        repartition_if_underpartitioned(lines_df).filter(
            "line_no > 1 AND line_text <> ''"
        ),
        fields=split_fields("line_text"),
    )
    validated_df = with_columns(
        data_df.join(_parse_header_layouts(lines_df), "file_id", "left"),
        status="IF(width IS NULL, 'bad_header', IF(array_size(fields) = width, 'ok', 'bad_line'))",
    )
    # Null out the field positions of invalid lines so that all their supply columns are null.
    masked_df = with_columns(validated_df, places="IF(status = 'ok', places, NULL)")
    field_exprs = {
        name: f"nullif(element_at(fields, places[{i}]), '')"
        for i, name in enumerate(REQUIRED_COLUMNS)
    }
    return cast_columns(
        masked_df.select(*QUARANTINE_COLUMNS, *named_columns(**field_exprs)),
        SUPPLY_COLUMNS,
    )


def ingest(lines_df: DataFrame, table_path: str, quarantine: str) -> DataFrame:
    """Overwrite `table_path` with valid lines and `quarantine` with invalid ones, and return all written rows."""
    parsed_df = parse_lines(lines_df)
    written_dfs = run_concurrently(
        lines_df.sparkSession,
        lambda: write_table(
            parsed_df.filter("status = 'ok'").drop("line_text"), table_path
        ),
        lambda: write_table(
            parsed_df.filter("status <> 'ok'").selectExpr(*QUARANTINE_COLUMNS),
            quarantine,
        ),
    )
    return union_all(written_dfs).drop("line_text")


def build_header_catalog(lines_df: DataFrame) -> DataFrame:
    """Return the file count, spelling count, and first and last file ID for each normalized column name."""
    headers_df = with_columns(
        lines_df.filter("line_no = 1"), spelling=f"explode({split_fields('line_text')})"
    )
    spellings_df = headers_df.filter("spelling <> ''")
    catalog_df = spellings_df.groupBy(
        *named_columns(column_name=_normalized_name_expr("spelling"))
    ).agg(
        *named_columns(
            file_count="count(DISTINCT file_id)",
            spelling_count="count(DISTINCT spelling)",
            first_file_id="min(file_id)",
            last_file_id="max(file_id)",
        )
    )
    return catalog_df.withColumn(
        "is_required", catalog_df["column_name"].isin(REQUIRED_COLUMNS)
    )


def ingest_supply_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch supply files into one typed table and quarantine invalid lines."""
    output_dir = new_scratch_path(spark, "ingest")
    return ingest(
        load(spark, data_dir, "supply_file_lines"),
        f"{output_dir}/lots",
        f"{output_dir}/quarantine",
    )


def file_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names in the branch supply files to detect schema drift before loading."""
    return build_header_catalog(load(spark, data_dir, "supply_file_lines"))
