"""Helpers for writing projections, aggregates and sort orders as SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr


def quoted(name: str) -> str:
    """Quote a column name with backticks, since names read from files may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named_columns(**expressions: str) -> list[Column]:
    """Columns for `select` or `agg`, as in `named(moved_qty="sum(optimized_move_qty)")`."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def agg_each(agg_func: str, *columns: str) -> list[Column]:
    """Apply one aggregate to several columns, keeping their names, e.g. `agg_each("max", "cost", "days")`."""
    return named_columns(**{name: f"{agg_func}({name})" for name in columns})


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the original input columns."""
    existing_cols = {name: quoted(name) for name in rows.columns}
    return rows.selectExpr(
        *(
            sql if sql == quoted(name) else f"{sql} AS {quoted(name)}"
            for name, sql in (existing_cols | expressions).items()
        )
    )


def sort_keys(order: Sequence[str]) -> list[Column]:
    """Build sort keys from column names, each optionally followed by " desc". Nulls always sort last."""
    return [
        (
            desc_nulls_last(key.removesuffix(" desc"))
            if key.endswith(" desc")
            else asc_nulls_last(key)
        )
        for key in order
    ]


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
