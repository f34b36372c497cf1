"""Tests that a string column gets its default type only if all values cast losslessly, and that the check is cheap."""

import pytest

from lotflow.functions.parsing import is_lossy_cast, passes_fast_type_check
from lotflow.sources import extracts
from lotflow.sources.extracts import fitting_types

DEFAULT_TYPES = {
    "sku_number": "bigint",
    "flag": "int",
    "lead_time": "double",
    "due": "date",
}


def texts(spark, **overrides):
    defaults = {
        "sku_number": "string(id)",
        "flag": "string(nullif(id % 3, 2))",
        "lead_time": "string(id / 4)",
    }
    column_exprs = defaults | {"due": "'2025-06-30'"} | overrides
    return spark.range(0, 3_000, 1, 1).selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )


@pytest.fixture
def checked(monkeypatch):
    """Record the number of rows passed to each per-value type check."""
    original_check = extracts._without_misfits
    row_counts = []

    def check_spy(df, types):
        row_counts.append(df.count())
        return original_check(df, types)

    monkeypatch.setattr(extracts, "_without_misfits", check_spy)
    return row_counts


@pytest.mark.parametrize("kind", DEFAULT_TYPES.values())
def test_fast_type_check_rejects_lossy_casts(spark, kind):
    # Synthetic values, most of them intentionally malformed.
    values = [
        None,
        "",
        "7",
        "-0",
        "007",
        "1.",
        "1,5",
        "1\n",
        " 1",
        "1.2.3",
        "2147483648",
        "9" * 19,
        "2025-02-30",
        "-",
    ]
    df = spark.createDataFrame(
        [(value, None) for value in values], "text string, other string"
    )
    passing_df = df.filter(passes_fast_type_check({"text": kind, "other": "double"}))
    lossy_flags = [
        row[0] for row in passing_df.selectExpr(is_lossy_cast("text", kind)).collect()
    ]
    assert lossy_flags and not any(lossy_flags)


def test_only_rows_failing_fast_check_are_checked_per_value(spark, checked):
    df = texts(
        spark, flag="IF(id = 2999, 'Y', '1')", lead_time="IF(id = 2000, '1e3', '2.5')"
    )
    assert fitting_types(df, DEFAULT_TYPES) == {
        "sku_number": "bigint",
        "lead_time": "double",
        "due": "date",
    }
    assert checked[-1] == 2


def test_incompatible_columns_do_not_force_per_value_check_of_all_rows(spark, checked):
    df = texts(
        spark,
        sku_number="'AB-' || id",
        due="'30.06.2025'",
        flag="IF(id = 2999, '01', '1')",
    )
    assert fitting_types(df, DEFAULT_TYPES) == {"lead_time": "double"}
    assert checked[-1] == 1
