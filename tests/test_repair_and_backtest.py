"""Tests for extract repair and for backtesting weekly transfers against historical usage."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from lotflow.plans.backtest import (
    FIRST_MONDAY,
    backtest_transfers,
    transfer_policy_backtest,
)
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import MOVE_QTY, POSITION_KEY
from lotflow.sources.repair import write_repaired_extracts
from lotflow.sources.tables import load_raw_table, read_table
from tests.brute_force import get_key
from tests.comparison import assert_same_rows
from tests.samples import RUN_DATE, make_extracts, lane, lot, need, table


def test_repair_produces_plannable_extracts_and_is_idempotent(spark, tmp_path):
    lots = [
        lot("A", units=9),
        lot(" a\t", units=7),
        lot("A", "L2", limit=12.0),
        lot("A", ""),
        lot(" "),
    ]
    extracts = make_extracts(
        spark,
        lots,
        [need("a"), need("B", 50.0), need("b", math.nan), need("B", sku_number=None)],
    )
    repair_report = write_repaired_extracts(
        extracts.supply, extracts.demand, f"{tmp_path}/once"
    )
    assert sorted(
        map(
            tuple,
            repair_report.select(
                "branch_code", "row_count", "repaired_rows", "position_limit"
            ).collect(),
        )
    ) == [
        ("A", 1, 0, 12),
        ("A", 1, 1, 100),
        ("A", 2, 1, 12),
        ("B", 2, 1, 50),
    ]
    quarantined = read_table(spark, f"{tmp_path}/once/quarantine/supply_lots")
    assert dict(quarantined.select("branch_code", "reason").collect()) == {
        "A": "missing lot_number",
        " ": "missing branch_code",
    }

    def load_repaired(folder):
        return [
            load_raw_table(spark, f"{tmp_path}/{folder}", name)
            for name in ("supply_lots", "branch_demand")
        ]

    supply, demand = load_repaired("once")
    moves = compute_guarded_moves(
        extracts._replace(supply=supply, demand=demand), RUN_DATE
    )
    assert dict(moves.select("lot_number", MOVE_QTY).collect()) == {"L1": 7, "L2": 5}
    write_repaired_extracts(supply, demand, f"{tmp_path}/twice")
    for repaired_once, repaired_twice in zip(
        load_repaired("once"), load_repaired("twice")
    ):
        assert_same_rows(repaired_once, repaired_twice)


def test_monday_transfer_prefers_active_lane_and_covers_same_week_usage(spark):
    source_lot = lot(
        "A",
        total_net_available_after_unallocated_so=10.0,
        source_protected_quantity=2.0,
    )
    extracts = make_extracts(
        spark,
        [source_lot],
        [need(branch, destination_target_qty=5.0) for branch in "BC"],
        [lane("A", "C", "2024-01-01")],
    )
    transaction = need("B") | {
        "txn_id": 1,
        "used_at": datetime(2024, 1, 7, 23, tzinfo=UTC),
        "quantity": 4.0,
    }
    result_df = backtest_transfers(
        extracts,
        table(spark, "usage_transactions", [transaction, transaction]),
        FIRST_MONDAY,
        3,
    )
    assert sorted(row[2:] for row in result_df.collect()) == [
        ("A", 0, 8, 0, 0, 0, 2),
        ("B", 4, 0, 3, 1, 4, 0),
        ("C", 0, 0, 5, 0, 0, 5),
    ]


@pytest.mark.parametrize("sample", ["awkward", "small"])
def test_backtest_matches_python_reference_simulation(spark, request, sample):
    data_dir = request.getfixturevalue(f"{sample}_dir")
    sql = request.getfixturevalue(f"{sample}_sql")
    supply = defaultdict(Counter)
    demand = defaultdict(Counter)
    for metrics_by_position, name in (
        (supply, "supply_lots"),
        (demand, "branch_demand"),
    ):
        for row in sql.query(f"FROM {name}").to_pylist():
            if None not in get_key(row, POSITION_KEY):
                finite_values = {
                    column: value
                    for column, value in row.items()
                    if isinstance(value, float) and math.isfinite(value)
                }
                metrics_by_position[get_key(row, POSITION_KEY)] |= Counter(
                    finite_values
                )
    opening_stock = {
        key: metrics["available_quantity"] for key, metrics in demand.items()
    }
    opening_stock |= {
        key: metrics["total_net_available_after_unallocated_so"]
        for key, metrics in supply.items()
    }
    target = {key: demand[key]["destination_target_qty"] for key in opening_stock}
    usage = {
        get_key(row, [*POSITION_KEY, "week_start"]): row["used_qty"]
        for row in sql.table("stream_weekly_usage").to_pylist()
    }
    pairs = [
        (src, dst)
        for src in supply
        for dst in opening_stock
        if src[:2] == dst[:2] and target[dst]
    ]
    lanes = [tuple(row.values()) for row in sql.table("distinct_lanes").to_pylist()]

    stock, (used, sent, received, unmet) = dict(opening_stock), (
        Counter() for _ in range(4)
    )
    for monday in (FIRST_MONDAY + timedelta(weeks=week) for week in range(78)):
        active_routes = {
            (src, dst)
            for src, dst, start, end in lanes
            if start <= monday and (not end or monday < end)
        }
        scores = {
            pair: demand[pair[1]]["candidate_score"]
            + ((pair[0][2], pair[1][2]) in active_routes)
            for pair in pairs
        }
        for *_, (src, dst) in sorted(
            (-supply[pair[0]]["candidate_score"], -scores[pair], pair) for pair in pairs
        ):
            surplus = stock[src] - max(
                supply[src]["source_protected_quantity"], target[src]
            )
            units = max(0, min(surplus, target[dst] - stock[dst]))
            stock[src], sent[src] = stock[src] - units, sent[src] + units
            stock[dst], received[dst] = stock[dst] + units, received[dst] + units
        for key in stock:
            units = usage.get((*key, monday), 0)
            used[key] += units
            unmet[key] += max(0, units - stock[key])
            stock[key] = max(0, stock[key] - units)
    expected = {
        key: (
            used[key],
            sent[key],
            received[key],
            unmet[key],
            max(0, used[key] - opening_stock[key]),
            stock[key],
        )
        for key in stock
    }
    assert sent.total() > 0
    assert {
        row[:3]: row[3:] for row in transfer_policy_backtest(spark, data_dir).collect()
    } == expected
