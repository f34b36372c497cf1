"""Parse numbers and dates from the string columns of an extract.

Each parser takes and returns a SQL expression. Unparseable strings become null, regardless of the
session's ANSI mode. Strings are validated against a regex first, because Spark's own casts also
accept values that are invalid in an extract, such as `30d`, `5f` or a bare year.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns, quoted

_NUMBER_PATTERN = r"(?i)\A\s*[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf(inity)?)\s*\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DATE_PATTERN = r"(?s)\A *(\d{4}-\d{2}-\d{2})([ T].*)?\z"

# Candidate types for schema inference, narrowest first, each with the regex its values must match.
_INFERENCE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal(38,0)": _INTEGER_PATTERN,
    "double": rf"\ANaN\z|{_NUMBER_PATTERN}",
    "boolean": r"(?i)\A(true|false)\z",
    "date": r"\A\d{4}-\d{2}-\d{2}\z",
    "timestamp": _DATE_PATTERN,
}

# Strings that match these patterns are always safe to cast to the corresponding type.
_FAST_PATH_PATTERNS = {
    "double": r"-?\d++\.?+\d*+",
    "int": r"(?:0|-?[1-9]\d{0,8}+)",
    "bigint": r"(?:0|-?[1-9]\d{0,17}+)",
}


def parse_number(expr: str) -> str:
    """Parse decimal or scientific notation, or `inf`, with an optional sign and surrounding whitespace."""
    return f"CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({expr} AS double) END"


def parse_integer(expr: str, dtype: str = "bigint") -> str:
    """Parse an integer with an optional sign and surrounding spaces."""
    return f"CASE WHEN {expr} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({expr} AS {dtype}) END"


def parse_date(expr: str) -> str:
    """Parse a `yyyy-MM-dd` date, ignoring surrounding spaces and any time after a space or `T`."""
    return (
        f"try_cast(nullif(regexp_extract({expr}, r'{_DATE_PATTERN}', 1), '') AS date)"
    )


def nan_to_null(expr: str) -> str:
    """Replace NaN with null. Apply before comparing or summing, as Spark orders NaN above every number."""
    return f"nanvl({expr}, CAST(NULL AS double))"


def is_finite(expr: str) -> str:
    """Return a predicate for a number that is neither NaN nor infinite. Null input yields null."""
    return f"abs({expr}) < double('inf')"


def is_positive(expr: str) -> str:
    """Return a predicate for a number greater than 0. NaN yields false, and null yields null."""
    return f"nanvl({expr}, 0) > 0"


def parse_as(expr: str, dtype: str) -> str:
    """Parse a string expression as the Spark type `dtype`."""
    if dtype == "string":
        return expr
    if dtype == "double":
        return parse_number(expr)
    return parse_date(expr) if dtype == "date" else parse_integer(expr, dtype)


def is_lossy_cast(expr: str, dtype: str) -> str:
    """Return a predicate for casts to `dtype` that lose data, such as unparseable text or a code's leading zeros."""
    if dtype == "double":
        return f"({expr} NOT IN ('', 'NaN') AND {expr} NOT RLIKE r'{_NUMBER_PATTERN}')"
    return f"({expr} <> '' AND NOT string({parse_as(expr, dtype)}) <=> {expr})"


def passes_fast_type_check(types: Mapping[str, str]) -> str:
    """Return a cheap predicate that is true only if `is_lossy_cast` flags none of a row's values.

    Numeric columns are concatenated and matched with a single regex. It expects a fixed number of
    delimiters, so a value that contains the delimiter fails the check.
    """
    numeric_patterns = {
        expr: _FAST_PATH_PATTERNS[dtype]
        for expr, dtype in types.items()
        if dtype in _FAST_PATH_PATTERNS
    }
    concat_args = ", ".join(
        ["','", *(f"coalesce({expr}, '0')" for expr in numeric_patterns)]
    )
    other_checks = (
        f"{is_lossy_cast(expr, dtype)} IS NOT TRUE"
        for expr, dtype in types.items()
        if expr not in numeric_patterns
    )
    return " AND ".join(
        [
            rf"concat_ws({concat_args}) RLIKE r'\A{','.join(numeric_patterns.values())}\z'",
            *other_checks,
        ]
    )


def inferred_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each string column, omitting columns that are all null or fit no type."""
    values = df.selectExpr("posexplode(array(*)) AS (place, value)").filter(
        "value IS NOT NULL"
    )
    type_checks = {
        dtype: f"bool_and(value RLIKE r'{pattern}' AND try_cast(value AS {dtype}) IS NOT NULL)"
        for dtype, pattern in _INFERENCE_PATTERNS.items()
    }
    results = values.groupBy("place").agg(*named_columns(**type_checks)).collect()
    return {
        df.columns[col_index]: list(type_checks)[matches.index(True)]
        for col_index, *matches in results
        if any(matches)
    }


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast the columns listed in `types`, and replace NaN with null in all double columns.

    Other columns are unchanged. Unparseable strings become null, or fail the job if `strict` is set.
    """
    cast_exprs = {}
    for name, source_type in df.dtypes:
        column = quoted(name)
        target_type = types.get(name, source_type)
        if source_type == "string" and target_type != "string":
            parsed_expr = parse_as(column, target_type)
            cast_exprs[name] = (
                _value_or_raise(parsed_expr, name) if strict else parsed_expr
            )
        elif target_type == "double":
            cast_exprs[name] = nan_to_null(f"CAST({column} AS double)")
        elif target_type != source_type:
            cast_exprs[name] = f"try_cast({column} AS {target_type})"
    return with_columns(df, **cast_exprs)


def _value_or_raise(parsed_expr: str, name: str) -> str:
    error_expr = f"raise_error(concat('unreadable {name}: ', {quoted(name)}))"
    return f"CASE WHEN {quoted(name)} IS NOT NULL THEN coalesce({parsed_expr}, {error_expr}) END"
