"""Data quality reports for the extracts: validation rules, column profiles, duplicate keys and cost outliers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from lotflow.functions.columns import (
    with_columns,
    literal,
    named_columns,
    quoted,
    union_all,
)
from lotflow.functions.parsing import is_finite, nan_to_null, parse_date, parse_number
from lotflow.operators.candidates import prepare_lots
from lotflow.operators.joins import join_null_safe, join_summary
from lotflow.operators.scans import exact_median
from lotflow.schema import (
    ITEM_KEY,
    LANE_KEY,
    LOT_KEY,
    POSITION_KEY,
    SUPPLY_NUMERIC_STRING_COLUMNS,
)
from lotflow.session import run_concurrently
from lotflow.sources.extracts import (
    EXTRACT_TABLES,
    require_columns,
    repartition_if_underpartitioned,
)
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import load, load_raw_table, write_table


def _any_null_expr(columns: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def _parse_number_column(column: str) -> str:
    return parse_number(f"string({column})")


def _parse_date_column(column: str) -> str:
    return parse_date(f"string({column})")


_POSITION_RULES = {
    "missing_key": _any_null_expr(POSITION_KEY),
    "padded_code": "branch_code <> trim(branch_code)",
}

# Per-extract predicates matching the rows that planning would silently drop or misread.
VALIDATION_RULES = {
    "supply_lots": _POSITION_RULES
    | {
        "negative_capacity": (
            f"least({_parse_number_column('net_available_after_unallocated_so')}, {_parse_number_column('max_available_to_move')}) < 0"
        ),
        "missing_lot": _any_null_expr(["lot_number", "inventory_location_code"]),
        "bad_number": " OR ".join(
            f"({name} IS NOT NULL AND {_parse_number_column(name)} IS NULL)"
            for name in SUPPLY_NUMERIC_STRING_COLUMNS
        ),
    },
    "branch_demand": _POSITION_RULES
    | {"negative_capacity": f"{_parse_number_column('max_available_to_receive')} < 0"},
    "supply_lanes": {
        "missing_key": _any_null_expr([*LANE_KEY, "effective_from"]),
        "bad_date": " OR ".join(
            f"({name} IS NOT NULL AND {_parse_date_column(name)} IS NULL)"
            for name in ("effective_from", "effective_thru")
        ),
        "empty_period": f"{_parse_date_column('effective_thru')} <= {_parse_date_column('effective_from')}",
    },
}

EXTRACT_KEYS = {"supply_lots": LOT_KEY, "branch_demand": POSITION_KEY}


def _matching_names_expr(conditions: Mapping[str, str]) -> str:
    """Build a SQL array expression of the names whose condition is true."""
    name_exprs = ", ".join(
        f"IF({predicate}, {literal(name)}, NULL)"
        for name, predicate in conditions.items()
    )
    return f"array_compact(array({name_exprs}))"


def validate(df: DataFrame, rules: Mapping[str, str], output_dir: str) -> DataFrame:
    """Write each row to `passed` or `quarantine` under `output_dir`, and return failure counts per rule.

    A quarantined row is written once, with its failed rules listed in `broken_rules`.
    """
    is_invalid = (
        "(" + " OR ".join(f"({predicate})" for predicate in rules.values()) + ")"
    )
    passed, quarantined = run_concurrently(
        df.sparkSession,
        lambda: write_table(
            df.filter(f"{is_invalid} IS NOT TRUE"), f"{output_dir}/passed"
        ),
        lambda: write_table(
            with_columns(
                df.filter(is_invalid), broken_rules=_matching_names_expr(rules)
            ),
            f"{output_dir}/quarantine",
        ),
    )
    failure_count_exprs = named_columns(
        **{
            name: f"count_if(array_contains(broken_rules, {literal(name)}))"
            for name in rules
        }
    )
    counts = union_all([passed, quarantined]).agg(
        *failure_count_exprs, *named_columns(total_rows="count(*)")
    )
    return counts.unpivot("total_rows", list(rules), "rule_name", "failed_rows").select(
        "rule_name", "failed_rows", "total_rows"
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing and distinct counts, numeric range and maximum string length.

    All columns are profiled in one scan, and value counts are partially aggregated before the shuffle.
    """
    stack_args, metadata_rows = [], []
    for ordinal, field in enumerate(df.schema):
        column = quoted(field.name)
        data_type = field.dataType
        number_expr = (
            nan_to_null(f"double({column})")
            if isinstance(data_type, NumericType)
            else "double(NULL)"
        )
        text_expr = (
            "string(NULL)"
            if isinstance(data_type, DoubleType | FloatType)
            else f"string({column})"
        )
        stack_args.append(f"{ordinal}, {number_expr}, {text_expr}")
        metadata_rows.append(
            f"({ordinal}, {literal(field.name)}, {isinstance(data_type, StringType)})"
        )
    unpivoted = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, number, text)"
    )
    is_missing = "number IS NULL AND text IS NULL"
    column_stats = (
        unpivoted.groupBy("place", "number", "text")
        .count()
        .groupBy("place")
        .agg(
            *named_columns(
                row_count="sum(count)",
                missing_count=f"sum(IF({is_missing}, count, 0))",
                distinct_count=f"count_if(NOT ({is_missing}))",
                min_value="min(number)",
                max_value="max(number)",
                max_length="max(length(text))",
            )
        )
    )
    column_metadata = df.sparkSession.sql(
        f"VALUES {', '.join(metadata_rows)} AS columns(place, column_name, is_text)"
    )
    profiled = column_metadata.join(column_stats, "place", "left").fillna(
        0, ["row_count", "missing_count", "distinct_count"]
    )
    return with_columns(profiled, max_length="IF(is_text, max_length, NULL)").drop(
        "place", "is_text"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count, distinct row count and conflicting columns."""
    # Shuffle only the key columns to find duplicates, then compare full rows for just those keys.
    duplicate_keys = materialize(
        df.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    duplicate_rows = join_null_safe(df, duplicate_keys, keys, "semi")
    versions = duplicate_rows.groupBy(*map(quoted, df.columns)).agg(
        *named_columns(copy_count="count(*)")
    )
    non_key_columns = {
        name: quoted(name) for name in sorted(set(df.columns) - set(keys))
    }
    conflict_conditions = {
        name: f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
        for name, column in non_key_columns.items()
    }
    return versions.groupBy(*keys).agg(
        *named_columns(
            row_count="sum(copy_count)",
            version_count="count(*)",
            differing_columns=f"array_join({_matching_names_expr(conflict_conditions)}, ',')",
        )
    )


def find_cost_outliers(
    supply: DataFrame, factor: float = 5.0, min_rows: int = 5
) -> DataFrame:
    """Return lots priced over `factor` times above or below the item median, for items with at least `min_rows` priced rows."""
    cost_column = "unit_cost_pmar_amount"
    lots = (
        prepare_lots(supply).selectExpr(*LOT_KEY, cost_column).dropna(subset=ITEM_KEY)
    )
    priced_lots = lots.filter(f"{cost_column} > 0 AND {is_finite(cost_column)}")
    medians = exact_median(priced_lots, ITEM_KEY, cost_column).filter(
        f"value_count >= {min_rows}"
    )
    cost_ratios = join_summary(priced_lots, medians, ITEM_KEY).selectExpr(
        *LOT_KEY,
        cost_column,
        "median AS median_cost",
        f"{cost_column} / median AS cost_ratio",
        "value_count AS priced_rows",
    )
    return cost_ratios.filter(
        f"cost_ratio NOT BETWEEN 1 / double({factor}) AND double({factor})"
    )


def _with_table_name(table: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{literal(table)} AS table_name", "*")


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three extracts before a run, quarantine invalid rows, and count failures by rule."""
    output_dir = new_scratch_path(spark, "validation")

    def validate_table(table: str) -> DataFrame:
        df = load_raw_table(spark, data_dir, table)
        require_columns(df.columns, EXTRACT_TABLES[table], table)
        return _with_table_name(
            table,
            validate(
                repartition_if_underpartitioned(df),
                VALIDATION_RULES[table],
                f"{output_dir}/{table}",
            ),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(validate_table, table) for table in VALIDATION_RULES)
        )
    )


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of the supply and demand extracts, to check whether a batch is usable."""
    return union_all(
        _with_table_name(
            table,
            profile(
                repartition_if_underpartitioned(load_raw_table(spark, data_dir, table))
            ),
        )
        for table in EXTRACT_KEYS
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate lot and demand position keys in the extracts."""
    return union_all(
        _with_table_name(
            table, find_duplicate_keys(load_raw_table(spark, data_dir, table), keys)
        )
        for table, keys in EXTRACT_KEYS.items()
    )


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots whose unit cost is far from the item median, before that cost is used to value moves."""
    return find_cost_outliers(load(spark, data_dir, "supply_lots"))
