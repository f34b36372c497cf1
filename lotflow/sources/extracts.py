"""Read and export the three input extracts of a planning run, stored as CSV files or Parquet tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotflow.functions.columns import with_columns, quoted
from lotflow.functions.csv_fields import CsvDialect
from lotflow.functions.parsing import (
    cast_columns,
    inferred_types,
    is_lossy_cast,
    passes_fast_type_check,
)
from lotflow.schema import (
    DEMAND_COLUMNS,
    DEMAND_VALUE_COLUMNS,
    LANE_COLUMNS,
    LOT_KEY,
    PLANNING_TYPES,
    POSITION_KEY,
    SUPPLY_COLUMNS,
    SUPPLY_VALUE_COLUMNS,
)
from lotflow.session import run_concurrently
from lotflow.sources.csv_files import CsvFiles
from lotflow.sources.tables import load, load_raw_table, read_table

EXTRACT_TABLES = {
    "supply_lots": SUPPLY_COLUMNS,
    "branch_demand": DEMAND_COLUMNS,
    "supply_lanes": LANE_COLUMNS,
}

FileFormat = Literal["csv", "parquet"]

# A lossy cast in a sample of this size rejects a type early. Accepting a type always requires checking every row.
_INITIAL_SAMPLE_ROWS = 1_000

# Files are written per RFC 4180: quotes are doubled, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExtractError(ValueError):
    """Raised when an extract's columns don't match those required for planning."""


class ExtractPaths(NamedTuple):
    """Paths to the extracts. Each is a file, a directory or a glob pattern."""

    supply: str
    demand: str
    lanes: str


class Extracts(NamedTuple):
    """Supply lots, branch demand and the lanes between branches."""

    supply: DataFrame
    demand: DataFrame
    lanes: DataFrame

    def for_planning(self) -> "Extracts":
        """Drop the descriptive columns that are only used in reports."""
        return self._replace(
            supply=self.supply.drop(
                *SUPPLY_COLUMNS.keys() - {*LOT_KEY, *SUPPLY_VALUE_COLUMNS}
            ),
            demand=self.demand.drop(
                *DEMAND_COLUMNS.keys() - {*POSITION_KEY, *DEMAND_VALUE_COLUMNS}
            ),
        )


def _normalize_column_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores, without trimming."""
    return rows.toDF(*map(_normalize_column_name, rows.columns))


def require_columns(
    columns: Sequence[str], required: Iterable[str], extract_label: str
) -> None:
    """Raise `ExtractError` listing the required columns that are missing or duplicated."""
    counts = {name: columns.count(name) for name in required}
    if missing := [name for name, count in counts.items() if count == 0]:
        raise ExtractError(
            f"{extract_label} lacks required columns: {', '.join(missing)}"
        )
    if duplicates := [name for name, count in counts.items() if count > 1]:
        raise ExtractError(
            f"{extract_label} repeats required columns: {', '.join(duplicates)}"
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    single_line_records: bool = False,
    dialect: CsvDialect = CsvDialect(),
    strict: bool = False,
) -> DataFrame:
    """Parse CSV files with a header row once, and return the materialized result.

    Columns are strings unless `schema` or `infer_types` is given. Values that don't match the schema become
    null. Type inference scans every row and converts a code such as `0145` to 145. Headers that differ between
    files, ignoring case, fail the job so that data is never read into the wrong columns.

    Parsed values, including multiline ones, don't depend on file size. An empty field is null and `""` is the
    empty string. Blank lines are skipped, and invalid UTF-8 bytes become U+FFFD. Missing fields are null and
    extra fields are ignored; with `strict`, both fail the job. A quote that doesn't enclose a whole field is
    treated as a literal. `dialect` sets the delimiter and quote escaping.
    Set `single_line_records` only if no value contains a line break; it saves a pass over large files.
    """
    csv_files = CsvFiles.at(spark, path, dialect)
    if schema is None:
        df = csv_files.read(single_line_records, strict)
        types = inferred_types(df) if infer_types else {}
    else:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = replace(csv_files, header=schema.names).read(single_line_records, strict)
        types = {field.name: field.dataType.simpleString() for field in schema}
    return _try_cast_columns(df, types)


def _try_cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return with_columns(
        rows,
        **{
            name: f"try_cast({quoted(name)} AS {dtype})"
            for name, dtype in types.items()
        },
    )


def fitting_types(rows: DataFrame, usual: Mapping[str, str]) -> dict[str, str]:
    """Return the default types in `usual` for the SKU and descriptive string columns that cast losslessly."""
    string_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in PLANNING_TYPES
    ]
    candidate_types = {
        name: usual[name]
        for name in string_columns
        if usual.get(name, "string") != "string"
    }
    # Sample first to rule out columns in a different format, which would make every row fail the fast check.
    candidate_types = _without_misfits(
        rows.limit(_INITIAL_SAMPLE_ROWS), candidate_types
    )
    return _without_misfits(
        rows.filter(f"NOT ({passes_fast_type_check(candidate_types)})"), candidate_types
    )


def _without_misfits(rows: DataFrame, types: Mapping[str, str]) -> dict[str, str]:
    if not types:
        return {}
    lossy_flags = rows.selectExpr(
        *(f"bool_or({is_lossy_cast(name, dtype)})" for name, dtype in types.items())
    ).first()
    return {
        name: dtype
        for (name, dtype), is_lossy in zip(types.items(), lossy_flags)
        if not is_lossy
    }


def cast_to_default_types(extracts: Extracts) -> Extracts:
    """Cast the SKU and descriptive columns to their default types where the cast is lossless.

    For example, a flag written as `Y` stays a string. A single SKU such as `AB-100` or `007` keeps the
    SKU column a string in both extracts, so that SKUs are compared exactly.
    """
    inputs = [(extracts.supply, SUPPLY_COLUMNS), (extracts.demand, DEMAND_COLUMNS)]
    safe_types = run_concurrently(
        extracts.supply.sparkSession,
        *(partial(fitting_types, *args) for args in inputs),
    )
    sku_types = {
        (dict(df.dtypes) | types)["sku_number"]
        for (df, _), types in zip(inputs, safe_types)
    }
    overrides = {"sku_number": "string"} if "string" in sku_types else {}
    # All values are already validated, so the cast can skip pattern matching.
    typed = (
        cast_columns(_try_cast_columns(df, types | overrides), {})
        for (df, _), types in zip(inputs, safe_types)
    )
    return Extracts(*typed, extracts.lanes)


def open_extract(
    spark: SparkSession,
    path: str,
    required: Iterable[str],
    file_format: FileFormat = "csv",
    dialect: CsvDialect = CsvDialect(),
    **csv_options: bool,
) -> Callable[[], DataFrame]:
    """Validate an extract's columns and return a function that reads it with normalized column names.

    Extra columns are preserved, and are read as strings from CSV files.
    """
    source = (
        CsvFiles.at(spark, path, dialect)
        if file_format == "csv"
        else read_table(spark, path)
    )
    require_columns(
        list(map(_normalize_column_name, source.columns)),
        required,
        f"the extract at {path}",
    )
    return lambda: normalize_columns(
        source.read(**csv_options) if file_format == "csv" else source
    )


def read_extracts(
    spark: SparkSession,
    paths: ExtractPaths,
    file_format: FileFormat = "csv",
    **csv_options: bool | CsvDialect,
) -> Extracts:
    """Read all three extracts, validating their columns before any other work starts."""
    open_reader = partial(open_extract, spark, file_format=file_format, **csv_options)
    readers = run_concurrently(
        spark,
        *(partial(open_reader, *args) for args in zip(paths, EXTRACT_TABLES.values())),
    )
    return Extracts(*run_concurrently(spark, *readers))


def load_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """Load all three extracts from a directory of Parquet tables."""
    return Extracts(*(load(spark, data_dir, name) for name in EXTRACT_TABLES))


def repartition_if_underpartitioned(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the DataFrame would use at most half of the cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def export_extract(rows: DataFrame, path: str) -> str:
    """Write a CSV extract to a new directory, with headers such as "Branch Code", and return its path."""
    export_df = repartition_if_underpartitioned(rows).toDF(
        *(name.replace("_", " ").title() for name in rows.columns)
    )
    export_df.write.options(**CSV_DIALECT).csv(path)
    return path


def export_extracts(spark: SparkSession, data_dir: str, folder: str) -> ExtractPaths:
    """Export the three extracts in `data_dir` as CSV files under `folder`."""

    def export_table(name: str) -> str:
        return export_extract(load_raw_table(spark, data_dir, name), f"{folder}/{name}")

    return ExtractPaths(
        *run_concurrently(
            spark, *(partial(export_table, name) for name in EXTRACT_TABLES)
        )
    )
