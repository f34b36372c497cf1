"""Parquet table I/O and the input table schemas used by the built-in jobs."""

from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lotflow.schema import (
    DEMAND_COLUMNS,
    DEMAND_VALUE_COLUMNS,
    LANE_COLUMNS,
    LOT_KEY,
    POSITION_KEY,
    SUPPLY_COLUMNS,
    SUPPLY_NUMERIC_STRING_COLUMNS,
    SUPPLY_VALUE_COLUMNS,
    to_ddl,
)
from lotflow.sources import files

# Default snapshot date of the extracts in a data directory. Jobs can override it.
EXTRACT_DATE = date(2025, 6, 30)

_CDC_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "received_at": "timestamp",
    "change_type": "string",
}

INPUT_TABLES = {
    "supply_lots": SUPPLY_COLUMNS
    | dict.fromkeys(SUPPLY_NUMERIC_STRING_COLUMNS, "string"),
    "branch_demand": DEMAND_COLUMNS,
    "supply_lanes": LANE_COLUMNS,
    "supply_file_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "supply_changes": _CDC_COLUMNS
    | {name: SUPPLY_COLUMNS[name] for name in LOT_KEY + SUPPLY_VALUE_COLUMNS},
    "demand_changes": _CDC_COLUMNS
    | {name: DEMAND_COLUMNS[name] for name in POSITION_KEY + DEMAND_VALUE_COLUMNS},
    "usage_transactions": {
        "txn_id": "bigint",
        "used_at": "timestamp",
        "received_at": "timestamp",
        "sku_number": "bigint",
        "sku_source": "string",
        "branch_code": "string",
        "quantity": "double",
    },
    "transfer_orders": {
        "order_id": "bigint",
        "run_date": "date",
        "sku_number": "bigint",
        "sku_source": "string",
        "source_branch": "string",
        "lot_number": "string",
        "destination_branch": "string",
        "unit_cost_pmar_amount": "double",
        "days_to_dnsa": "double",
        "source_candidate_score": "double",
        "destination_candidate_score": "double",
        "ordered_qty": "double",
        "decision": "string",
        "shipped_at": "timestamp",
        "delivered_at": "timestamp",
        "delivered_qty": "double",
        "planner_note": "string",
    },
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table's declared columns, using an explicit schema to skip schema inference."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def load_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with all its columns, including undeclared ones."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at `path`."""
    return spark.read.parquet(path)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises `FileExistsError` if `path` holds something other than Spark output.

    An overwrite deletes the whole directory first, so this check guards against a mistyped path.
    """
    spark = df.sparkSession
    has_content = files.exists(spark, path) and (
        files.is_file(spark, path) or files.count_glob_matches(spark, f"{path}/*")
    )
    if has_content and not files.count_glob_matches(
        spark, path + "/{_SUCCESS,_temporary,part-*,*=*/part-*}"
    ):
        raise FileExistsError(
            f"{path} holds something other than a table, and is not replaced"
        )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_column_catalog(df: DataFrame) -> DataFrame:
    """Return the column names of `df`, in order, as a single `column_name` column. No data is scanned."""
    return df.sparkSession.createDataFrame(
        [(name,) for name in df.columns], "column_name string"
    )
