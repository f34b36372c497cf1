"""Tests for rationing and freight policies, using hand-computed cases and a brute-force reference."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from lotflow.operators.candidates import build_planning_model
from lotflow.plans.freight import (
    allocate_with_expiry_margin,
    plan_minimum_shipment,
    compute_median_transit_days,
    allocate_without_returns,
)
from lotflow.plans.rationing import plan_fair_share, ration_scarce_items
from lotflow.plans.variants import (
    allocate_whole_packs,
    allocate_net_of_own_demand,
    plan_net_of_own_need,
)
from lotflow.reports.sensitivity import (
    binding_send_limits,
    find_send_limited_stock,
    compute_tie_break_sensitivity,
)
from lotflow.schema import (
    DESTINATION_KEY,
    ITEM_KEY,
    LOT_KEY,
    MOVE_QTY,
    POSITION_KEY,
    ROUTE_KEY,
    SOURCE_KEY,
    SOURCE_LOT_KEY,
)
from tests import brute_force
from tests.brute_force import (
    group_by_item,
    get_key,
    get_residual_candidates,
    get_quantities_by_move,
    sum_units_by_key,
)
from tests.samples import (
    RUN_DATE,
    RUN_START,
    make_extracts,
    lot,
    need,
    table,
    write_tables,
)


def shipped(moves, *extra_columns):
    return sorted(
        map(tuple, moves.select(*ROUTE_KEY, MOVE_QTY, *extra_columns).collect())
    )


def make_delivery_row(sender, receiver, days_ago, transit_hours=24):
    delivered_at = RUN_START - timedelta(days=days_ago)
    timestamps = {
        "shipped_at": delivered_at - timedelta(hours=transit_hours),
        "delivered_at": delivered_at,
    }
    return {
        "sku_number": 100,
        "sku_source": "X",
        "source_branch": sender,
        "destination_branch": receiver,
    } | timestamps


@pytest.mark.parametrize(
    ("stock", "expected"),
    [(30, [14, 14, 2]), (29, [14, 13, 2]), (90, [50, 20, 2])],
    ids=["even", "odd unit to the best receiver", "enough for all"],
)
def test_rationing_fills_small_demands_then_splits_remainder_equally(
    spark, stock, expected
):
    demand = [
        need("B", 50.0, score=3.0),
        need("C", 20.0, score=1.0),
        need("D", 2.0, score=2.0),
    ]
    moves = ration_scarce_items(
        make_extracts(spark, [lot("A", units=stock)], demand), RUN_DATE
    )
    assert shipped(moves) == [
        ("A", branch, units) for branch, units in zip("BCD", expected)
    ]


def test_rationing_eleven_units_gives_ten_equal_demands_at_least_one_each(spark):
    demand = [need(f"B{rank}", 5.0, score=-float(rank)) for rank in range(10)]
    moves = ration_scarce_items(
        make_extracts(spark, [lot("A", units=11)], demand), RUN_DATE
    )
    assert [units for *_, units in shipped(moves)] == [2, *[1] * 9]


def test_rationing_supplies_receiver_that_is_also_a_sender(spark):
    extracts = make_extracts(
        spark, [lot("A", days=9), lot("B", days=1)], [need("B"), need("C", score=2.0)]
    )
    assert shipped(ration_scarce_items(extracts, RUN_DATE)) == [
        ("A", "B", 10),
        ("B", "C", 10),
    ]


@pytest.fixture(params=["awkward", "medium"])
def sample(request):
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        f"{request.param}_sql"
    )


def test_fair_share_plan_is_max_min_fair_within_one_unit(spark, sample):
    data_dir, sql = sample
    plan = get_quantities_by_move(plan_fair_share(spark, data_dir).collect())
    candidates = sql.guarded_candidates()
    brute_force.assert_within_capacities(plan, candidates)
    received = sum_units_by_key(plan, DESTINATION_KEY)
    for rows in group_by_item(candidates).values():
        stock = Counter()
        for row in {get_key(row, SOURCE_LOT_KEY): row for row in rows}.values():
            stock[get_key(row, SOURCE_KEY)] = min(
                stock[get_key(row, SOURCE_KEY)] + row["lot_capacity"],
                row["source_capacity"],
            )
        demand = {
            get_key(row, DESTINATION_KEY): row["destination_capacity"] for row in rows
        }
        allocations = [received[branch] for branch in demand]
        for branch, demand_qty in demand.items():
            if received[branch] < min(demand_qty, stock.total() - stock[branch]):
                assert (
                    sum(allocations) == stock.total()
                    and received[branch] >= max(allocations) - 1
                )


def test_stock_reserved_for_own_demand_is_not_shipped(spark):
    demand = [need("A", 10.0), need("B", 50.0)]
    assert (
        shipped(
            allocate_net_of_own_demand(
                make_extracts(spark, [lot("A", limit=50.0)], demand), RUN_DATE
            )
        )
        == []
    )
    lots = [lot("A", units=4, limit=50.0), lot("C", units=8)]
    assert shipped(
        allocate_net_of_own_demand(make_extracts(spark, lots, demand), RUN_DATE)
    ) == [("C", "A", 6), ("C", "B", 2)]


def test_sender_retains_enough_stock_for_own_demand(spark, medium_dir, medium_sql):
    units_by_lot = {
        get_key(row, LOT_KEY): row["feasible_move_qty_row"] or 0
        for row in medium_sql.table("prepare_supply").to_pylist()
    }
    stock = sum_units_by_key(
        {key: max(units, 0) for key, units in units_by_lot.items()}, SOURCE_KEY
    )
    sent = sum_units_by_key(
        get_quantities_by_move(plan_net_of_own_need(spark, medium_dir).collect()),
        SOURCE_KEY,
    )
    demand = [
        row
        for row in medium_sql.table("prepared_demand").to_pylist()
        if (row["max_available_to_receive"] or 0) > 0
    ]
    surpluses = [
        stock[key] - sent[key] - row["max_available_to_receive"]
        for row in demand
        if (key := get_key(row, POSITION_KEY)) in sent
    ]
    assert surpluses and min(surpluses) >= 0


def test_partial_packs_are_not_shipped(spark):
    extracts = make_extracts(
        spark,
        [lot("A", units=20, limit=math.inf)],
        [need("B", 11.0, score=2.0), need("C", 50.0)],
    )
    assert shipped(
        allocate_whole_packs(build_planning_model(extracts, RUN_DATE), 6)
    ) == [("A", "B", 6), ("A", "C", 12)]


def test_slow_route_excludes_near_expiry_lot_but_allows_undated_lot(spark):
    deliveries = [make_delivery_row("A", "B", 5, hours) for hours in (10, 121, 900)] + [
        make_delivery_row("A", "B", 0, 1)
    ]
    transit_days = compute_median_transit_days(
        table(spark, "transfer_orders", deliveries), RUN_DATE
    )
    extracts = make_extracts(
        spark,
        [lot("A", days=35), lot("A", "L2", 4, days=None)],
        [need("B", score=2.0), need("C")],
    )
    moves = allocate_with_expiry_margin(
        extracts, transit_days, RUN_DATE, margin_days=30, untried_route_days=5
    )
    assert shipped(moves, "transit_days", "days_on_arrival") == [
        ("A", "B", 4, 6, None),
        ("A", "C", 10, 5, 30),
    ]


def test_return_transfer_is_allowed_only_after_cooldown(spark):
    deliveries = table(
        spark,
        "transfer_orders",
        [
            make_delivery_row("B", "A", 30),
            make_delivery_row("C", "A", 31),
            make_delivery_row("A", "C", 1),
        ],
    )
    extracts = make_extracts(spark, [lot("A")], [need("B", score=2.0), need("C")])
    assert shipped(
        allocate_without_returns(extracts, deliveries, RUN_DATE, days=30)
    ) == [("A", "C", 10)]


def test_closing_route_below_minimum_can_cascade_to_another_route(spark, tmp_path):
    other_sku = {"sku_number": 200}
    lots = [
        lot("A", units=4, days=9),
        lot("B", units=10, days=1),
        lot("B", units=10, **other_sku),
    ]
    demand = [need("C", 4.0, score=2.0), need("D", 10.0), need("C", 10.0, **other_sku)]
    data_dir = write_tables(tmp_path, supply_lots=lots, branch_demand=demand)
    moves = plan_minimum_shipment(spark, data_dir, least_units=10)
    assert shipped(moves, "shipment_qty") == [("B", "C", 4, 14), ("B", "C", 10, 14)]


def test_closed_route_reopens_when_residual_stock_meets_minimum(spark, tmp_path):
    demand = [need("B", 30.0, score=2.0), need("C", 60.0)]
    data_dir = write_tables(
        tmp_path, supply_lots=[lot("A", units=60)], branch_demand=demand
    )
    assert shipped(plan_minimum_shipment(spark, data_dir), "shipment_qty") == [
        ("A", "C", 60, 60)
    ]


@pytest.mark.parametrize(
    ("sample", "least"), [("awkward", 20), ("medium", 50)], indirect=["sample"]
)
def test_all_shipments_meet_minimum_and_plan_is_maximal(spark, sample, least):
    data_dir, sql = sample
    moves = plan_minimum_shipment(spark, data_dir, least_units=least).collect()
    plan = get_quantities_by_move(moves)
    candidates = sql.guarded_candidates()
    brute_force.assert_within_capacities(plan, candidates)
    route_totals = sum_units_by_key(plan, ROUTE_KEY)
    assert (
        len(plan) == len(moves)
        and {get_key(row, ROUTE_KEY): row.shipment_qty for row in moves} == route_totals
    )
    assert min(route_totals.values()) >= least
    residual_by_route = defaultdict(Counter)
    for row in get_residual_candidates(plan, candidates):
        item_units, item = residual_by_route[get_key(row, ROUTE_KEY)], get_key(
            row, ITEM_KEY
        )
        item_units[item] = min(
            item_units[item] + row["lot_left"],
            row["source_left"],
            row["destination_left"],
        )
    assert all(
        route not in route_totals and item_units.total() < least
        for route, item_units in residual_by_route.items()
    )


def test_send_limited_qty_is_capped_by_unmet_demand_at_other_branches(spark):
    lots = [lot("A", number, units=8, limit=10.0) for number in ("L1", "L2")]
    extracts = make_extracts(spark, lots, [need("A", 99.0), need("B", 14.0)])
    assert find_send_limited_stock(extracts, RUN_DATE).collect() == [
        (100, "X", "A", 10, 6, 4, 4)
    ]


def test_send_limited_stock_includes_remainder_of_lot_exceeding_limit(spark):
    extracts = make_extracts(
        spark, [lot("A", units=100, limit=10.0)], [need("B", 50.0)]
    )
    assert find_send_limited_stock(extracts, RUN_DATE).collect() == [
        (100, "X", "A", 10, 90, 40, 40)
    ]


def test_removing_binding_send_limit_adds_reported_held_back_qty(
    spark, medium_dir, medium_sql
):
    candidates = medium_sql.guarded_candidates()
    available_by_lot = defaultdict(list)
    for row in medium_sql.table("prepare_supply").to_pylist():
        if (
            units := row["net_available_after_unallocated_so"]
        ) is not None and None not in get_key(row, LOT_KEY):
            available_by_lot[get_key(row, LOT_KEY)].append(units)
    plan = brute_force.allocate_greedily(candidates)
    sent = sum_units_by_key(plan, SOURCE_KEY)
    relaxed_candidates = [
        row
        for row in candidates
        if 0 < row["source_capacity"] == sent[get_key(row, SOURCE_KEY)]
    ]
    for row in relaxed_candidates:
        available_qty = min(available_by_lot[get_key(row, SOURCE_LOT_KEY)], default=0)
        row.update(
            source_capacity=math.inf,
            lot_capacity=max(row["lot_capacity"], available_qty),
        )
    candidates_by_sender = defaultdict(list)
    for row in get_residual_candidates(plan, relaxed_candidates):
        candidates_by_sender[get_key(row, SOURCE_KEY)].append(
            row
            | {
                f"{name}_capacity": row[f"{name}_left"]
                for name in brute_force.LEDGER_KEYS
            }
        )
    reported = {
        get_key(row, SOURCE_KEY): row.held_back_qty
        for row in binding_send_limits(spark, medium_dir).collect()
    }
    assert reported == {
        sender: sum(brute_force.allocate_greedily(rows).values())
        for sender, rows in candidates_by_sender.items()
    }


def test_tie_break_affects_only_receivers_with_equal_scores(spark):
    extracts = make_extracts(
        spark, [lot("A")], [need("B", 4.0, score=2.0), need("C", 5.0), need("D", 5.0)]
    )
    assert compute_tie_break_sensitivity(
        build_planning_model(extracts, RUN_DATE)
    ).collect() == [(100, "X", 10, 10, 6, 0.4)]
