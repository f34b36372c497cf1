"""Helpers for running the SQL definitions in DuckDB and comparing tables regardless of row order."""

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotflow import definitions
from lotflow.sources.tables import INPUT_TABLES


class SqlResults:
    """Lazily computed, cached results of the SQL definitions for one data directory."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self.computed = set()
        for table in INPUT_TABLES:
            self.connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def table(self, name: str) -> pa.Table:
        """Return the result of the named SQL definition."""
        return self.query(f"FROM {name}", name)

    def guarded_candidates(self) -> list[dict]:
        """Return all candidates with their guarded capacities, in priority order."""
        return self.table("guarded_candidates").sort_by("priority_rank").to_pylist()

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        """Run a query against the input tables and the results of the SQL definitions in `dependencies`."""
        for step in (
            step
            for name in dependencies
            for step in (*definitions.resolve_dependencies(name), name)
        ):
            if step not in self.computed:
                self.connection.execute(
                    f"CREATE TABLE {step} AS {definitions.render_query(step)}"
                )
                self.computed.add(step)
        return self.connection.sql(sql).to_arrow_table()


def _to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {}
    for name in sorted(table.column_names):
        values = table[name]
        if pa.types.is_timestamp(values.type):
            values = values.cast(pa.timestamp("us"))
        elif pa.types.is_list(values.type):
            values = pc.binary_join(values, ">")
        columns[name] = values
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return (
        pa.table(columns)
        .sort_by([(name, "ascending") for name in sort_columns])
        .to_pandas(types_mapper=pd.ArrowDtype)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles are compared with a tolerance; null and NaN are distinct."""
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    assert actual_pdf.dtypes.to_dict() == expected_pdf.dtypes.to_dict()
    assert len(actual_pdf) == len(expected_pdf)
    for name in actual_pdf:
        actual_column = actual_pdf[name]
        expected_column = expected_pdf[name]
        if actual_column.equals(expected_column):
            continue
        pd.testing.assert_series_equal(
            actual_column.isna(), expected_column.isna(), obj=name
        )
        if actual_column.dtype == "double[pyarrow]":
            actual_column = actual_column.astype(float)
            expected_column = expected_column.astype(float)
        pd.testing.assert_series_equal(
            actual_column, expected_column, rtol=1e-9, atol=1e-9, obj=name
        )
