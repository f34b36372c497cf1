"""Tests for plans with no SQL reference, checked against brute-force implementations."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotflow.kernels import networks
from lotflow.operators.candidates import build_planning_model
from lotflow.operators.moves import allocate_candidates
from lotflow.plans.docks import (
    derive_dock_limits,
    plan_shared_dock_limits,
    allocate_dock_capacity,
)
from lotflow.plans.optimal import (
    solve_best_score_plan,
    greedy_optimality_gap,
    split_lots_and_routes,
    compute_optimality_gap,
    plan_best_score,
)
from lotflow.plans.variants import (
    ACTIVE_LANES_ONLY_RULES,
    build_lane_candidates,
    plan_item_sample,
    plan_net_of_own_need,
)
from lotflow.reports.plan_effects import find_bidirectional_positions
from lotflow.schema import ITEM_KEY, MOVE_KEY, MOVE_QTY
from tests import brute_force
from tests.brute_force import (
    compute_optimal_score,
    group_by_item,
    get_key,
    get_quantities_by_move,
)
from tests.comparison import SqlResults
from tests.samples import RUN_DATE, make_extracts, lane, lot, need, table, write_tables


def unit_score(row):
    return row["source_candidate_score"] + row["destination_candidate_score_adjusted"]


def test_off_lane_candidates_are_pruned_unless_needed_to_resolve_capacity(spark):
    rng = random.Random(6)
    branches = [None, *"ABCDEFGH"]
    lots = []
    demand = []
    for sku in range(40):
        for branch in rng.choices(branches[:4], k=12):
            units = rng.randint(1, 9)
            limit = rng.choice([4.0, 9.0, 20.0])
            days = rng.randrange(2)
            lots.append(
                lot(branch, f"L{rng.randrange(2)}", units, limit, days, sku_number=sku)
            )
        for branch in rng.choices(branches, k=10):
            units = rng.choice([6.0] * 6 + [3.0, None])
            score = rng.choice([None, -0.5, 0.0, 0.5, 3.0])
            demand.append(need(branch, units, score, sku_number=sku))
    extracts = make_extracts(
        spark, lots, demand, [lane(*route) for route in ("AB", "AE", "BF", "CA")]
    )

    def allocate_on_lanes(model):
        columns = [
            *MOVE_KEY,
            MOVE_QTY,
            "active_lane_flag",
            "lot_capacity",
            "source_capacity",
            "destination_capacity",
        ]
        rows = allocate_candidates(model, ACTIVE_LANES_ONLY_RULES, columns).collect()
        return sorted(row for row in rows if row.active_lane_flag), len(rows)

    expected, full_count = allocate_on_lanes(build_planning_model(extracts, RUN_DATE))
    actual, reduced_count = allocate_on_lanes(build_lane_candidates(extracts, RUN_DATE))
    assert actual == expected and len(expected) < reduced_count < 0.7 * full_count


def test_greedy_plan_can_be_suboptimal(spark):
    extracts = make_extracts(
        spark,
        [lot("A", days=9), lot("B", days=1)],
        [need("B", 10.0), need("C", 10.0)],
        [lane("A", "C")],
    )
    gap = compute_optimality_gap(build_planning_model(extracts, RUN_DATE)).first()
    assert (gap.greedy_qty, gap.best_qty, gap.greedy_lane_qty, gap.best_lane_qty) == (
        10,
        20,
        10,
        10,
    )


def test_off_lane_routes_are_stored_once_per_destination(spark):
    extracts = make_extracts(
        spark, [lot(branch) for branch in "ABCD"], [need("Z")], [lane("A", "Z")]
    )
    _, routes = split_lots_and_routes(
        build_planning_model(extracts, RUN_DATE), told_apart="active_lane_flag = 1"
    )
    assert routes.sort("greedy_qty").select(
        "source_branch", "greedy_qty"
    ).collect() == [("A", 10), (None, 30)]


def test_max_flow_saturates_direct_routes_to_reduce_path_searches(monkeypatch):
    rng = random.Random(4)
    original_best_path = networks._best_path
    searches = []
    monkeypatch.setattr(
        networks,
        "_best_path",
        lambda *args: searches.append(1) or original_best_path(*args),
    )
    rows = []
    for item in range(60):
        capacities = [rng.randint(0, 9) / 2 for _ in range(6)]
        rows += [
            (item, f"S{source}", None, 1.0, rng.randint(1, 9) / 2, 4.0)
            for source in range(6)
        ]
        rows += [
            (item, f"S{edge // 6}", f"R{edge % 6}", 0.0, None, capacities[edge % 6])
            for edge in rng.sample(range(36), 12)
        ]
    columns = [
        "item",
        "source_branch",
        "destination_branch",
        "score",
        "units",
        "branch_limit",
    ]

    def solve(uniform_scores):
        searches.clear()
        flows = networks.best_flows(
            ["item"], pa.table(dict(zip(columns, zip(*rows)))), uniform_scores
        ).to_pandas()
        return flows.groupby("item").flow_qty.sum().to_dict(), len(searches)

    (expected, baseline_searches), (totals, max_flow_searches) = solve(False), solve(
        True
    )
    assert totals == expected and max_flow_searches < baseline_searches / 2


def test_optimality_gap(spark, awkward_dir, awkward_sql):
    gaps = {
        get_key(row, ITEM_KEY): row[2:]
        for row in greedy_optimality_gap(spark, awkward_dir).collect()
    }
    expected = {}
    for item, rows in group_by_item(awkward_sql.guarded_candidates()).items():
        networks = (rows, [row for row in rows if row["active_lane_flag"]])
        totals = [
            (
                sum(brute_force.allocate_greedily(candidates).values()),
                compute_optimal_score(candidates, lambda _: 1),
            )
            for candidates in networks
        ]
        expected[item] = (*totals[0], *totals[1])
    assert gaps == expected


def assert_optimal_plan(plan_rows, candidates):
    first_row_by_key = {get_key(row): row for row in reversed(candidates)}
    assert len(plan_rows) == len(first_row_by_key)
    scores = {key: unit_score(row) for key, row in first_row_by_key.items()}
    assert {get_key(row): row.unit_score for row in plan_rows} == scores
    assert all(
        row.move_qty == 0 or (row.move_qty > 0 and row.unit_score > 0)
        for row in plan_rows
    )
    brute_force.assert_within_capacities(
        get_quantities_by_move(plan_rows, "move_qty"), candidates
    )
    plan_by_item = group_by_item(plan_rows)
    for item, rows in group_by_item(candidates).items():
        best_score = pytest.approx(compute_optimal_score(rows, unit_score))
        greedy_score = pytest.approx(
            sum(
                qty * scores[move]
                for move, qty in brute_force.allocate_greedily(rows).items()
            )
        )
        assert (
            sum(row.move_qty * row.unit_score for row in plan_by_item[item])
            == best_score
        )
        assert all(
            (row.item_best_score, row.item_greedy_score) == (best_score, greedy_score)
            for row in plan_by_item[item]
        )


def test_best_score_plan(spark, awkward_dir, awkward_sql):
    assert_optimal_plan(
        plan_best_score(spark, awkward_dir).collect(), awkward_sql.guarded_candidates()
    )


def test_best_score_plan_for_large_item_with_distinct_lot_scores(
    spark, tmp_path, limit_groups
):
    rng = random.Random(3)
    scores = [rng.choice([-2, 0, 3]) + rng.random() / 500 for _ in range(90)]
    lots = [
        lot(rng.choice("ABC"), f"L{score}", rng.randint(1, 5), 70.0, score=score)
        for score in scores
    ]
    demand = [
        need("A", 41.0, score=2.5),
        need("D", 63.5, score=0.5),
        need("E", 80.0, score=-1.0),
    ]
    data_dir = write_tables(
        tmp_path, supply_lots=lots, branch_demand=demand, supply_lanes=[lane("B", "D")]
    )
    limit_groups(60)
    assert_optimal_plan(
        plan_best_score(spark, data_dir).collect(),
        SqlResults(data_dir).guarded_candidates(),
    )


def test_best_score_plan_with_unlimited_stock(spark):
    lots = [
        lot("A", lot_number, units="inf", limit=math.inf, score=score)
        for lot_number, score in (("L1", 1.0), ("L2", 2.0))
    ]
    rows = solve_best_score_plan(
        build_planning_model(make_extracts(spark, lots, [need("B", 6.0)]), RUN_DATE)
    ).collect()
    assert {(row.lot_number, row.move_qty, row.item_best_score) for row in rows} == {
        ("L1", 0, 18),
        ("L2", 6, 18),
    }


def test_higher_cost_item_gets_dock_priority_and_other_item_uses_next_source(spark):
    high_cost_item = {"sku_number": 200, "unit_cost_pmar_amount": "90"}
    lots = [lot("A", days=9), lot("B", days=1), lot("A", **high_cost_item)]
    extracts = make_extracts(
        spark, lots, [need("C", 10.0), need("C", 10.0, sku_number=200)]
    )
    moves = allocate_dock_capacity(
        extracts,
        spark.createDataFrame([("A", 12)], "branch_code string, dock_limit int"),
        RUN_DATE,
    )
    assert {
        (row.sku_number, row.source_branch, row[MOVE_QTY], row.dock_left)
        for row in moves.collect()
    } == {
        (200, "A", 10, 2),
        (100, "A", 2, 0),
        (100, "B", 8, math.inf),
    }


def test_dock_limits_are_fraction_of_branch_movable_quantity(spark):
    lots = [
        lot("A", units=30, limit=40.0),
        lot("A", "L2", units=30, limit=40.0),
        lot("A", units=8, sku_number=2),
    ]
    assert derive_dock_limits(table(spark, "supply_lots", lots), 0.25).collect() == [
        ("A", 12)
    ]


@pytest.mark.parametrize("sample", ["awkward", "medium"])
def test_dock_plan_respects_limits_and_leaves_no_residual_candidates(
    spark, request, sample
):
    data_dir = request.getfixturevalue(f"{sample}_dir")
    sql = request.getfixturevalue(f"{sample}_sql")
    moves = plan_shared_dock_limits(spark, data_dir, share=0.25).collect()
    limits = dict(
        derive_dock_limits(
            spark.read.parquet(f"{data_dir}/supply_lots.parquet"), 0.25
        ).collect()
    )
    candidates = [
        row | {"dock_capacity": limits[row["source_branch"]]}
        for row in sql.guarded_candidates()
    ]
    plan = get_quantities_by_move(moves)
    brute_force.assert_within_capacities(plan, candidates)
    assert len(plan) == len(moves) and plan != brute_force.allocate_greedily(candidates)
    assert (
        brute_force.get_residual_candidates(
            plan, candidates, brute_force.LEDGER_KEYS | {"dock": ["source_branch"]}
        )
        == []
    )
    for (branch,), shipped_qty in brute_force.sum_units_by_key(
        plan, ["source_branch"]
    ).items():
        assert (
            min(row.dock_left for row in moves if row.source_branch == branch)
            == limits[branch] - shipped_qty
        )


def test_netting_removes_bidirectional_positions(spark, awkward_dir, awkward_sql):
    assert awkward_sql.table("cross_shipments").num_rows > 0
    assert find_bidirectional_positions(
        plan_net_of_own_need(spark, awkward_dir)
    ).isEmpty()


def test_item_sampling_is_independent_of_other_rows(spark, small_dir, tmp_path):
    lots = pq.read_table(f"{small_dir}/supply_lots.parquet").to_pylist()
    subset_dir = write_tables(tmp_path, supply_lots=lots[:300][::-1] * 2)
    subset_df, full_df = (
        plan_item_sample(spark, data_dir).select(*ITEM_KEY, "sampled")
        for data_dir in (subset_dir, small_dir)
    )
    assert set(subset_df.collect()) < set(full_df.collect())
