"""Tests for the planning rules, using cases small enough to verify by hand."""

import math

import pytest
from pyspark.errors import PySparkException

from lotflow.functions.parsing import cast_columns
from lotflow.operators.candidates import (
    CandidateOptions,
    build_analysis_table,
    build_candidates,
    build_model,
    prepare_lots,
)
from lotflow.operators.capacities import resolve_capacities
from lotflow.operators.lanes import active_periods
from lotflow.operators.moves import (
    GUARDED_RULES,
    SOURCE_LEDGER,
    STANDARD_RULES,
    choose_moves,
    coerce_numeric,
    rank_candidates,
)
from lotflow.schema import MOVE_COLUMNS, MOVE_QTY
from tests.samples import RUN_DATE, make_extracts, lane, lot, need, table

RUN_DATE_OPTIONS = CandidateOptions(RUN_DATE)


def plan(extracts, rules=STANDARD_RULES):
    moves = choose_moves(build_model(extracts, RUN_DATE_OPTIONS), rules)
    return sorted(
        map(tuple, moves.select("lot_number", "destination_branch", MOVE_QTY).collect())
    )


@pytest.fixture
def example(spark):
    return make_extracts(
        spark,
        [
            lot("A", "L1", units=40, limit=50.0, days=300, score=2.0),
            lot("A", "L2", units=30, limit=50.0, days=200, score=5.0),
            lot("B", "L3", units=25, limit=100.0, days=100),
            lot("E", "L4", units=10, limit=10.0, days=50),
        ],
        [
            need("A", 5.0, score=9.0),
            need("C", 30.0, score=2.0),
            need("D", 25.0, score=2.5),
        ],
        [lane("A", "C", first="2025-06-30"), lane("A", "D", end="2025-06-30")],
    )


def test_enforces_lot_source_and_destination_capacities(example):
    assert plan(example) == [
        ("L1", "C", 30),
        ("L1", "D", 10),
        ("L2", "D", 10),
        ("L3", "A", 5),
        ("L3", "D", 5),
    ]


@pytest.mark.parametrize("receivers", ["CD", "DC"])
def test_ties_are_broken_by_branch_code_not_row_order(spark, receivers):
    assert plan(make_extracts(spark, [lot("A")], map(need, receivers))) == [
        ("L1", "C", 10)
    ]


@pytest.mark.parametrize(
    ("rules", "shipped"), [(STANDARD_RULES, 15), (GUARDED_RULES, 10)]
)
def test_negative_capacity_causes_overallocation_unless_guarded(spark, rules, shipped):
    extracts = make_extracts(
        spark, [lot("A", limit=10.0)], [need("B", -5.0, score=2.0), need("C", 20.0)]
    )
    assert plan(extracts, rules) == [("L1", "C", shipped)]


@pytest.mark.parametrize(
    ("limits", "winner"),
    [((5.0, 7.0, 5.0), 7), ((7.0, 5.0, 7.0), 5), ((0.0, 7.0, -0.0), 7)],
)
def test_conflicting_capacities_resolve_to_value_with_latest_first_occurrence(
    spark, limits, winner
):
    extracts = make_extracts(
        spark,
        [lot("A", f"L{n}", limit=limit) for n, limit in enumerate(limits)],
        [need("B")],
    )
    resolved = resolve_capacities(
        rank_candidates(build_model(extracts, RUN_DATE_OPTIONS)), SOURCE_LEDGER
    ).first()
    assert (resolved.capacity, resolved.distinct_values) == (winner, 2)
    assert sum(units for *_, units in plan(extracts)) == winner


def test_lot_with_null_number_or_location_is_not_allocated(spark):
    extracts = make_extracts(
        spark, [lot("A", None), lot("A", inventory_location_code=None)], [need("B")]
    )
    assert build_model(extracts, RUN_DATE_OPTIONS).rows().count() == 2
    assert plan(extracts) == []


def test_infinite_capacity_does_not_limit_allocation(spark):
    extracts = make_extracts(
        spark, [lot("A", units="inf", limit=math.inf)], [need("B", 4.0), need("C", 6.0)]
    )
    assert plan(extracts) == [("L1", "B", 4), ("L1", "C", 6)]


def test_feasible_quantity_ignores_nulls_and_compares_numerically(spark):
    lots = [
        lot("A", units=None, limit=50.0),
        lot("A", units=9, limit=10.0),
        lot("A", units="TBD", limit=math.nan),
    ]
    prepared = prepare_lots(table(spark, "supply_lots", lots))
    assert [row.feasible_move_qty_row for row in prepared.collect()] == [50, 9, None]


def test_null_score_gets_no_lane_bonus(spark):
    model = build_model(
        make_extracts(spark, [lot("A")], [need("B", score=None)], [lane("A", "B")]),
        RUN_DATE_OPTIONS,
    )
    assert model.rows().first().destination_candidate_score_adjusted is None
    assert choose_moves(model).first().destination_candidate_score_adjusted == 0


@pytest.mark.parametrize(
    ("lane_code", "supply_code", "flag"),
    [(" A", "A", 1), ("A", " A", 0), ("\tA", "A", 0)],
)
def test_trims_only_spaces_and_only_from_lane_codes(
    spark, lane_code, supply_code, flag
):
    extracts = make_extracts(
        spark, [lot(supply_code)], [need("B")], [lane(lane_code, "B")]
    )
    assert (
        build_model(extracts, RUN_DATE_OPTIONS).rows().first().active_lane_flag == flag
    )


def test_lane_start_date_is_inclusive_and_end_date_is_exclusive(spark):
    lanes = [
        lane("starts", "B", first="2025-06-30"),
        lane("ends", "B", end="2025-06-30"),
        lane("later", "B", first="2025-07-01"),
        lane("unreadable end", "B", end="1/2/2024"),
        lane("unreadable start", "B", first="2025-02-30"),
    ]
    active = active_periods(table(spark, "supply_lanes", lanes), RUN_DATE)
    assert {row.from_branch for row in active.collect()} == {"starts", "unreadable end"}


@pytest.mark.parametrize(
    ("cost", "end", "culprit"),
    [("2.5", "TBD", "effective_thru"), ("$2", None, "unit_cost")],
)
def test_strict_mode_raises_on_unparseable_values(spark, cost, end, culprit):
    extracts = make_extracts(
        spark,
        [lot("A", unit_cost_pmar_amount=cost)],
        [need("B")],
        [lane("A", "B", end=end)],
    )
    with pytest.raises(PySparkException, match=f"unreadable {culprit}"):
        build_model(extracts, CandidateOptions(RUN_DATE, strict=True)).rows().collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numeric_strings(spark, ansi):
    valid = {
        " 12 ": 12,
        "1e2": 100,
        "-.5": -0.5,
        "+3.": 3,
        "\t7E+00\n": 7,
        "inf": math.inf,
        "-Inf": -math.inf,
    }
    invalid = [
        "1,200",
        "abc",
        "NaN",
        "1d",
        "5f",
        "1_000",
        "0x10",
        "1e",
        ".",
        "１２",
        "",
        None,
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame(
        [(text,) for text in (*valid, *invalid)], "value string"
    )
    assert [row.value for row in cast_columns(df, {"value": "double"}).collect()] == [
        *valid.values(),
        *[None] * 12,
    ]
    assert [row.value for row in coerce_numeric(df, ["value"]).collect()] == [
        *valid.values(),
        *[0] * 12,
    ]


@pytest.mark.parametrize("lots", [[], [lot("A")]])
def test_empty_plan_preserves_columns(spark, lots):
    moves = choose_moves(
        build_model(make_extracts(spark, lots, [need("B", 0.0)]), RUN_DATE_OPTIONS)
    )
    assert (moves.columns, moves.count()) == (MOVE_COLUMNS, 0)
