"""Test that the change feed transforms the old extract into the new one and that the transit ledger balances."""

import math
import random
from collections import Counter
from datetime import UTC, date, datetime

from lotflow import cli
from lotflow.incremental.deliveries import split_change_feed, compare_extracts
from lotflow.incremental.replanning import LivePlan
from lotflow.plans.standard import compute_guarded_moves
from lotflow.reports.transit import build_transit_ledger
from lotflow.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.samples import RUN_DATE, RUN_START, make_extracts, lot, need, table


def test_applying_change_feed_to_old_extract_yields_new_extract(spark):
    rng = random.Random(3)
    old_rows, new_rows = (
        [
            (rng.choice([None, "", *map(str, range(60))]), rng.choice([None, 1.0]))
            for _ in range(90)
        ]
        for _ in "on"
    )
    old_df, new_df = (
        spark.createDataFrame(rows, "key string, units double")
        for rows in (old_rows, new_rows)
    )
    feed = compare_extracts(old_df, new_df, ["key"], ["units"]).collect()
    changed_keys = {row.key for row in feed}
    upserts = [(row.key, row.units) for row in feed if row.change_kind != "delete"]
    assert Counter(
        [row for row in old_rows if row[0] not in changed_keys] + upserts
    ) == Counter(new_rows)
    assert changed_keys == {
        key
        for key, _ in (Counter(old_rows) - Counter(new_rows))
        + (Counter(new_rows) - Counter(old_rows))
    }
    assert all(
        row.old_rows == [key for key, _ in old_rows].count(row.key) for row in feed
    )
    assert {(row.change_kind, row.old_rows > 0) for row in feed} == {
        ("insert", 0),
        ("update", 1),
        ("delete", 1),
    }


def test_change_feed_ignores_number_formatting_and_row_order(spark):
    old_df = spark.createDataFrame(
        [(None, " 12 "), (None, "TBD"), (1, "7E+00")], "key int, units string"
    )
    new_df = spark.createDataFrame(
        [(1, 7.0), (None, math.nan), (None, 12.0)], "key int, units double"
    )
    assert compare_extracts(old_df, new_df, ["key"], ["units"]).collect() == []


def test_live_plan_applies_change_feed_from_cli(spark, tmp_path):
    other_item = {"sku_number": 200}
    old = make_extracts(
        spark,
        [lot("A"), lot("A", "L2"), lot("A", **other_item)],
        [need("B", 15.0), need("B", **other_item)],
    )
    new = make_extracts(
        spark,
        [lot("A", units=3), lot("C"), lot("A", **other_item)],
        [need("D", 12.0), need("B", **other_item)],
    )
    options = ["--input-format=parquet", f"--feed={tmp_path}/feed"]
    for version, extracts in {"old": old, "new": new}.items():
        for name in ("supply", "demand"):
            getattr(extracts, name).write.parquet(f"{tmp_path}/{version}/{name}")
            options.append(f"--{version}-{name}={tmp_path}/{version}/{name}")
    cli.main(["changes", *options])

    plan = LivePlan(f"{tmp_path}/plan", old.lanes, RUN_DATE)
    plan.start(old.supply, old.demand)
    plan.apply(1, *split_change_feed(read_table(spark, f"{tmp_path}/feed"), RUN_START))
    assert_same_rows(
        plan.current().drop("plan_as_of"), compute_guarded_moves(new, RUN_DATE)
    )
    assert {
        row.sku_number for row in plan.current().filter("plan_as_of IS NULL").collect()
    } == {200}


def test_transit_ledger_matches_hand_computed_values(spark):
    def make_order(
        shipped_day, delivered_day, ordered_qty, delivered_qty=None, unit_cost=2.0
    ):
        timestamps = (
            day and datetime(2025, 1, day, 2, tzinfo=UTC)
            for day in (shipped_day, delivered_day)
        )
        measures = {
            "ordered_qty": ordered_qty,
            "delivered_qty": delivered_qty,
            "unit_cost_pmar_amount": unit_cost,
        }
        return (
            {"destination_branch": "B"}
            | dict(zip(["shipped_at", "delivered_at"], timestamps))
            | measures
        )

    orders = [
        make_order(1, 11, 1e17),
        make_order(10, 12, 0.3, 0.3, math.inf),
        make_order(11, 11, 5.0, 6.0),
        make_order(14, None, 2.0),
    ]
    orders += [
        make_order(12, 11, 9.0),
        make_order(None, 12, 9.0),
        make_order(10, 12, math.nan),
        make_order(2, 3, 9.0),
        make_order(20, 21, 9.0),
    ]
    ledger_df = build_transit_ledger(
        table(spark, "transfer_orders", orders), date(2025, 1, 10), date(2025, 1, 14)
    )
    assert [tuple(row[2:]) for row in ledger_df.orderBy("ledger_date").collect()] == [
        (0.3, 0, 0, 2, 1e17, 2e17, date(2025, 1, 1)),
        (5, 1e17 + 6, -1, 1, 0.3, 0, date(2025, 1, 10)),
        (0, 0.3, 0, 0, 0, 0, None),
        (0, 0, 0, 0, 0, 0, None),
        (2, 0, 0, 1, 2, 4, date(2025, 1, 14)),
    ]
