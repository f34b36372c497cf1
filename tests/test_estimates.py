"""Test that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from lotflow.reports.sizing import (
    approx_branch_reach,
    approx_days_quantiles,
    approx_heavy_items,
)
from lotflow.reports.usage import approx_active_items
from lotflow.schema import ITEM_KEY, SOURCE_LOT_KEY
from tests.brute_force import get_key


@pytest.fixture(params=["awkward", "medium"])
def data(request):
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        f"{request.param}_sql"
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_branch_reach(spark, data):
    data_dir, sql = data
    feasible_filter = "feasible_move_qty_row > 0 AND max_available_to_move > 0 AND max_available_to_receive > 0"
    candidate_lots = defaultdict(list)
    for row in sql.query(
        f"FROM model_rows WHERE {feasible_filter}", "model_rows"
    ).to_pylist():
        candidate_lots[row["destination_branch"], row["active_lane_flag"]].append(
            get_key(row, SOURCE_LOT_KEY)
        )
    assert {
        row[:2]: row[2:] for row in approx_branch_reach(spark, data_dir).collect()
    } == {
        key: (
            len(lots),
            approx_count(len({lot[:2] for lot in lots})),
            approx_count(len(set(lots))),
        )
        for key, lots in candidate_lots.items()
    }


def test_days_quantiles(spark, data):
    data_dir, sql = data
    query = "FROM prepare_supply WHERE branch_code IS NOT NULL AND isfinite(days_to_dnsa) ORDER BY days_to_dnsa"
    days_by_branch = defaultdict(list)
    for row in sql.query(query, "prepare_supply").to_pylist():
        for group in (row["branch_code"], None):
            days_by_branch[group].append(row["days_to_dnsa"])
    estimates = approx_days_quantiles(spark, data_dir).collect()
    assert {row.branch_code: row.lot_rows for row in estimates} == {
        key: len(values) for key, values in days_by_branch.items()
    }
    for row in estimates:
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[2:]):
            ranks = [
                rank
                for rank, value in enumerate(days_by_branch[row.branch_code], start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row.lot_rows) for rank in ranks)
                <= 0.01 * row.lot_rows + 1
            )


def test_heavy_items(spark, data):
    data_dir, sql = data
    item_keys = sql.query(
        "FROM supply_lots WHERE sku_number IS NOT NULL AND sku_source IS NOT NULL"
    ).select(ITEM_KEY)
    counts = Counter(get_key(row, ITEM_KEY) for row in item_keys.to_pylist())
    assert set(approx_heavy_items(spark, data_dir).collect()) == {
        (*item, count, len(item_keys))
        for item, count in counts.items()
        if count * 500 >= len(item_keys)
    }


def test_active_items(spark, data):
    data_dir, sql = data
    items_by_branch_month = defaultdict(list)
    for row in sql.query(
        "FROM counted_transactions WHERE quantity > 0", "counted_transactions"
    ).to_pylist():
        items_by_branch_month[
            row["branch_code"], 12 * row["used_on"].year + row["used_on"].month
        ].append(get_key(row, ITEM_KEY))
    expected = {}
    for (branch, month), items in items_by_branch_month.items():
        trailing_items = {
            item
            for lag in range(6)
            for item in items_by_branch_month.get((branch, month - lag), [])
        }
        expected[branch, month] = (
            len(items),
            approx_count(len(set(items))),
            approx_count(len(trailing_items)),
        )
    estimates = approx_active_items(spark, data_dir).collect()
    assert {
        (row[0], 12 * row.month_start.year + row.month_start.month): row[2:]
        for row in estimates
    } == expected
