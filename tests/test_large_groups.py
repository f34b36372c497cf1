"""Test that large groups are partitioned across tasks and produce the same results as small groups."""

import logging
import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import product
from statistics import median

import pytest

from lotflow.functions.columns import with_columns, sort_keys
from lotflow.kernels.batches import sort_groups
from lotflow.kernels.ledgers import RANK, Ledger, Rules, is_move_or_negative
from lotflow.operators import block_allocation
from lotflow.operators.allocation import allocate
from lotflow.operators.candidates import (
    CandidateOptions,
    build_model,
    build_planning_model,
)
from lotflow.operators.fan_out import fan_out_join
from lotflow.operators.groups import Groups, in_blocks, map_groups
from lotflow.operators.moves import (
    GUARDED_RULES,
    STANDARD_RULES,
    allocate_candidates,
    choose_moves,
)
from lotflow.plans import docks
from lotflow.plans.docks import allocate_dock_capacity
from lotflow.plans.freight import consolidate_shipments
from lotflow.plans.rationing import ration_scarce_items
from lotflow.plans.variants import allocate_earliest_expiry_first
from lotflow.operators.scans import (
    exact_median,
    last_before,
    max_before,
    min_before,
    scan,
    with_running_aggregates,
    sum_before,
)
from lotflow.schema import MOVE_KEY, MOVE_QTY
from lotflow.session import (
    MAX_GROUP_ROWS_KEY,
    SHUFFLE_PARTITIONS_KEY,
    get_sized_session,
    with_settings,
)
from tests.samples import RUN_DATE, make_extracts, lane, lot, need


def skewed_item(spark):
    """Build extracts for one item with quantities prone to floating-point error and some negative and duplicate lots."""
    rng = random.Random(5)
    limits = {branch: rng.uniform(20, 90) for branch in "ABCDE"}
    lots = [
        lot(
            branch,
            f"L{rng.randrange(40)}",
            rng.uniform(-0.4, 4),
            limits[branch],
            days=rng.randrange(4),
        )
        for branch in rng.choices("ABCDE", k=150)
    ]
    demand = [
        need(branch, rng.uniform(10, 70), score=float(rng.randrange(3)))
        for branch in "AFGH"
    ]
    return make_extracts(
        spark,
        lots,
        [*demand, need("I", -3.3)],
        [lane("B", "F"), lane("C", "A"), lane("D", "G")],
    )


@pytest.mark.parametrize(
    "rules",
    [
        STANDARD_RULES,
        replace(
            GUARDED_RULES,
            minimum=1.5,
            eligible="destination_branch <> 'G'",
            precedence="days_to_dnsa",
        ),
    ],
    ids=["standard", "every option"],
)
def test_block_allocation_exactly_matches_unsplit_allocation(
    spark, limit_groups, rules
):
    ledger_columns = [
        f"{ledger.name}_{suffix}"
        for ledger in rules.ledgers
        for suffix in ("capacity", "left", "spare")
    ]

    def run_allocation(is_large):
        model = build_model(skewed_item(spark), CandidateOptions(RUN_DATE))
        assert (model.large is not None) == is_large
        return (
            allocate_candidates(
                model, rules, [RANK, *MOVE_KEY, MOVE_QTY, *ledger_columns]
            )
            .fillna(-1)
            .sort(RANK)
            .collect()
        )

    expected = run_allocation(is_large=False)
    limit_groups(90)
    assert run_allocation(is_large=True) == expected
    assert sum(row[MOVE_QTY] > 0 for row in expected) > 20


def test_precedence_sorts_large_item_once_and_resolves_capacities_by_priority(
    spark, limit_groups, monkeypatch
):
    original_in_blocks = block_allocation.in_blocks
    sorted_counts = []

    def in_blocks_spy(*args):
        blocks_df = original_in_blocks(*args)
        sorted_counts.append(blocks_df.count())
        return blocks_df

    # In priority order, the sender's distinct capacities are 9, 5, then 3. In allocation order, 5 would come last.
    limits = {2: 3.0, 4: 5.0, 27: 5.0, 1: 3.0}
    lots = [
        lot("A", f"L{days}", 1, limits.get(days, 9.0), days) for days in range(-1, 29)
    ]
    monkeypatch.setattr(block_allocation, "in_blocks", in_blocks_spy)
    limit_groups(20)
    moves = allocate_earliest_expiry_first(
        build_planning_model(
            make_extracts(spark, lots, [need("B"), need("C")]), RUN_DATE
        )
    ).collect()
    assert sorted((row.lot_number, row[MOVE_QTY]) for row in moves) == [
        ("L0", 1),
        ("L1", 1),
        ("L2", 1),
    ]
    assert 60 <= sum(sorted_counts) < 75


def assert_same_in_blocks(spark, limit_groups, plan):
    """Assert that the plan for one scarce item is unchanged when the item is processed as a large group."""
    lots = [lot("AB"[i % 2], f"L{i}", units=3, days=i) for i in range(8)]
    extracts = make_extracts(
        spark,
        lots,
        [need("C", 1.0, score=3.0), need("D", 20.0, score=2.0), need("E", 20.0)],
    )
    expected = sorted(plan(extracts).collect())
    limit_groups(7)
    assert expected and sorted(plan(extracts).collect()) == expected


def test_low_volume_routes_are_closed_for_large_item(spark, limit_groups):
    assert_same_in_blocks(
        spark,
        limit_groups,
        lambda extracts: consolidate_shipments(extracts, RUN_DATE, 5.0),
    )


def test_large_item_is_rationed(spark, limit_groups):
    assert_same_in_blocks(
        spark, limit_groups, lambda extracts: ration_scarce_items(extracts, RUN_DATE)
    )


def test_large_item_respects_dock_limits(spark, limit_groups):
    limits_df = spark.createDataFrame([("A", 4)], "branch_code string, dock_limit int")
    assert_same_in_blocks(
        spark,
        limit_groups,
        lambda extracts: allocate_dock_capacity(extracts, limits_df, RUN_DATE),
    )


def test_candidates_are_allocated_once_when_docks_have_capacity(spark, monkeypatch):
    monkeypatch.setattr(
        docks, "serve_candidates", lambda _: pytest.fail("served again")
    )
    limits_df = spark.createDataFrame([("A", 50)], "branch_code string, dock_limit int")
    moves = allocate_dock_capacity(
        make_extracts(spark, [lot("A")], [need("B", 4.0), need("C")]),
        limits_df,
        RUN_DATE,
    ).collect()
    assert sorted(
        (row.destination_branch, row[MOVE_QTY], row.dock_left) for row in moves
    ) == [
        ("B", 4, 46),
        ("C", 6, 40),
    ]


def test_sized_session_is_reused_until_config_changes(spark):
    session = with_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "40", MAX_GROUP_ROWS_KEY: "100"}
    )
    assert (
        get_sized_session(session, 150)
        is get_sized_session(session, 120)
        is not session
    )
    session.conf.set(MAX_GROUP_ROWS_KEY, "90")
    assert get_sized_session(session, 150).conf.get(MAX_GROUP_ROWS_KEY) == "90"
    assert get_sized_session(session, 900).conf.get(SHUFFLE_PARTITIONS_KEY) == "10"


@pytest.mark.parametrize(
    "order", [["number desc", "text", "id"], ["number", "text desc", "id"]]
)
def test_small_group_sort_matches_spark_sort_order(spark, order):
    numbers = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5]
    values = list(
        product([None, 1], numbers, [None, "", "a", "Z", "\uffee", "\U0001f600"])
    )
    random.Random(3).shuffle(values)
    schema = "id int, key int, number double, text string"
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(values)], schema)
    sort_only_columns = ["number", "text"]
    sorted_df = map_groups(
        df,
        ["key"],
        lambda groups: sort_groups(groups, ["key"], order, sort_only_columns),
        "id int, key int",
    )
    expected = df.sort("key", *sort_keys(order)).select("id", "key").collect()
    assert sorted(sorted_df.collect(), key=lambda row: row.key or 0) == expected


def test_identical_rows_are_split_into_bounded_blocks_across_tasks(spark, limit_groups):
    limit_groups(100)
    blocks_df = in_blocks(spark.range(0, 3000, 1, 6).selectExpr("7 AS key"), ["key"])
    sizes = [row["count"] for row in blocks_df.groupBy("block").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 100
    assert len(blocks_df.inputFiles()) > 1


@pytest.mark.parametrize(("left_rows", "right_rows"), [(900, 2), (2, 900), (40, 45)])
def test_skewed_join_key_on_either_side_is_spread_across_partitions(
    spark, limit_groups, left_rows, right_rows
):
    limit_groups(500)

    def make_skewed_df(hot_key_rows, value_column):
        key_expr = f"IF(id < {hot_key_rows}, 1, nullif(id - {hot_key_rows}, 1)) AS key"
        return spark.range(hot_key_rows + 3).selectExpr(
            key_expr, f"id AS {value_column}"
        )

    left_df = make_skewed_df(left_rows, "one")
    right_df = make_skewed_df(right_rows, "other")
    joined = fan_out_join(left_df, right_df, ["key"])
    assert Counter(joined.rows().collect()) == Counter(
        left_df.join(right_df, "key").collect()
    )
    partition_sizes = Counter(
        row[0] for row in joined.large.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 0.5 * left_rows * right_rows


def make_sender_chain(spark, count):
    """Build extracts where each sender's allocation depends on all earlier ones, so speculation on later blocks fails."""
    lots = [lot(f"S{i:02}", days=count - i) for i in range(count)]
    return make_extracts(spark, lots, [need(f"R{i:02}", 10.0) for i in range(count)])


def test_blocks_are_allocated_at_most_four_times_when_speculation_fails(
    spark, limit_groups, caplog
):
    limit_groups(24)
    with caplog.at_level(logging.INFO, block_allocation.__name__):
        moves = choose_moves(
            build_planning_model(make_sender_chain(spark, 24), RUN_DATE), GUARDED_RULES
        ).collect()
    expected = [(f"S{i:02}", f"R{i:02}", 10) for i in range(24)]
    assert (
        sorted(
            (row.source_branch, row.destination_branch, row[MOVE_QTY]) for row in moves
        )
        == expected
    )
    reallocated_counts = [
        record.args[0]
        for record in caplog.records
        if record.name == block_allocation.__name__
    ]
    assert 20 < sum(reallocated_counts) <= 3 * 24


@pytest.fixture
def written(monkeypatch):
    """Record materialized row counts: the total before the first pass, then one count per pass over the blocks."""
    original_materialize = block_allocation.materialize
    counts = [0]

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if (
            "served_in" in df.columns
            and materialized_df.filter("served_in = 0").isEmpty()
        ):
            counts.append(materialized_df.count())
        elif len(counts) == 1:
            counts[0] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(block_allocation, "materialize", materialize_spy)
    return counts


def relay(spark, num_blocks, units=1):
    """Build two-row blocks. Each receiver's second candidate is in the next block and determines that sender's allocation."""
    return spark.range(2 * num_blocks).selectExpr(
        "1 AS item",
        "id AS step",
        "id div 2 AS sender",
        "(id + 1) div 2 AS receiver",
        f"{units}D AS units",
    )


SENDER_CHAIN_RULES = Rules(
    [Ledger(name, ["item", name], "units", "units") for name in ("sender", "receiver")],
    ["step"],
)


def test_rows_written_grow_linearly_when_each_pass_finalizes_one_block(
    spark, limit_groups, written
):
    limit_groups(2)
    write_stats = []
    for num_blocks in (6, 24):
        written[:] = [0]
        # The first receiver is ineligible, so every sender falls through to its second receiver.
        rules = replace(SENDER_CHAIN_RULES, eligible="step > 0")
        moves_df = allocate(
            Groups.of(relay(spark, num_blocks), ["item"]),
            rules,
            ["step"],
            moves_only=True,
        )
        assert sorted(row.step for row in moves_df.collect()) == list(
            range(1, 2 * num_blocks, 2)
        )
        assert len(written) > num_blocks / 2
        write_stats.append((sum(written) / num_blocks, max(written[1:])))
    (small_run_per_block, _), (large_run_per_block, max_pass_rows) = write_stats
    assert large_run_per_block < 1.5 * small_run_per_block and max_pass_rows <= 20


def test_pass_count_depends_on_group_size_not_shuffle_partitions(spark, written):
    session = with_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "40", MAX_GROUP_ROWS_KEY: "100"}
    )
    moves = choose_moves(
        build_planning_model(make_sender_chain(session, 12), RUN_DATE), GUARDED_RULES
    ).collect()
    assert sorted((row.source_branch, row.destination_branch) for row in moves) == [
        (f"S{i:02}", f"R{i:02}") for i in range(12)
    ]
    assert 0 < len(written[1:]) <= spark.sparkContext.defaultParallelism


def test_blocks_after_demand_is_met_are_allocated_once_in_few_passes(
    spark, limit_groups, written
):
    limit_groups(10)
    lots = [lot(f"S{i % 7}", f"L{i}", units=0.1, days=i) for i in range(500)]
    model = build_planning_model(
        make_extracts(spark, lots, [need("A", 0.1), need("B", 0.1)]), RUN_DATE
    )
    assert choose_moves(model, GUARDED_RULES).count() == 2
    # About 100 blocks, each with two receivers and at most six senders and one lot split across a block boundary.
    assert len(written[1:]) <= 7 and sum(written[1:]) <= 105 * 9


def test_groups_sharing_a_block_or_no_ledger_match_unsplit_allocation(
    spark, limit_groups
):
    def run_allocation(df):
        return sorted(
            allocate(
                Groups.of(df, ["item"]), SENDER_CHAIN_RULES, ["item", "step", MOVE_QTY]
            ).collect()
        )

    uneven_df = with_columns(
        relay(spark, 16, units=0.7), item="int(sqrt(step + 9))", receiver="step % 3"
    )
    disjoint_df = with_columns(relay(spark, 4), sender="step", receiver="step")
    expected = run_allocation(uneven_df), run_allocation(disjoint_df)
    limit_groups(4)
    assert (run_allocation(uneven_df), run_allocation(disjoint_df)) == expected


@pytest.mark.parametrize("limit", [None, 4])
def test_keep_predicate_filters_on_capacity_during_allocation(
    spark, limit_groups, limit
):
    limit_groups(limit)
    groups = Groups.of(
        with_columns(relay(spark, 4), units="IF(step = 7, -1D, 1D)"), ["item"]
    )
    filtered_df = allocate(
        groups,
        SENDER_CHAIN_RULES,
        ["step", MOVE_QTY],
        keep=partial(is_move_or_negative, ["receiver_capacity"]),
    )
    assert sorted(filtered_df.collect()) == [(0, 1), (2, 1), (4, 1), (7, -1)]


def allocate_sequentially(rows, ledger_names):
    """Compute each row's amount sequentially. Conflicting capacities resolve to the last distinct value in first-seen order."""
    capacities, amounts = {}, []
    for row in rows:
        for name in ledger_names:
            capacities.setdefault((row["item"], name, row[name]), {})[
                row[f"{name}_units"]
            ] = None
    remaining = {account: list(values)[-1] for account, values in capacities.items()}
    for row in rows:
        accounts = [(row["item"], name, row[name]) for name in ledger_names]
        amounts.append(min(map(remaining.get, accounts)))
        remaining.update(
            {account: remaining[account] - amounts[-1] for account in accounts}
        )
    return amounts


@pytest.mark.parametrize(
    "sizes", [[240], [130, 60, 5]], ids=["one item", "three items"]
)
def test_block_allocation_matches_reference_with_recurring_conflicting_and_refilled_ledgers(
    spark, limit_groups, sizes
):
    rng = random.Random(len(sizes))
    cardinalities = {"lot": 70, "sender": 12, "receiver": 5}

    def make_ledger_fields(name):
        account_id = rng.randrange(cardinalities[name])
        units = (
            -0.7
            if account_id % 9 == 8
            else (300 + 7 * account_id) / cardinalities[name]
        )
        return {
            name: account_id,
            f"{name}_units": units * rng.choice([1] * 8 + [0.3, 1.1]),
        }

    rows = [
        {"item": item, "step": step}
        | make_ledger_fields("lot")
        | make_ledger_fields("sender")
        | make_ledger_fields("receiver")
        for item, size in enumerate(sizes)
        for step in range(size)
    ]
    limit_groups(20)
    rules = Rules(
        [
            Ledger(name, ["item", name], f"{name}_units", f"{name}_units")
            for name in cardinalities
        ],
        ["step"],
    )
    allocated_df = allocate(
        Groups.of(spark.createDataFrame(rows), ["item"]),
        rules,
        ["item", "step", MOVE_QTY],
    )
    expected = allocate_sequentially(rows, cardinalities)
    assert [row[MOVE_QTY] for row in sorted(allocated_df.collect())] == expected
    assert (
        min(expected) < 0
        and expected.count(0) > 20
        and sum(amount > 0 for amount in expected) > 20
    )


@pytest.mark.parametrize("limit", [None, 1000])
def test_planning_model_deduplicates_supply_and_demand(spark, limit_groups, limit):
    limit_groups(limit)
    assert (
        build_planning_model(
            make_extracts(spark, [lot("A")] * 300, [need("B")] * 300), RUN_DATE
        )
        .rows()
        .count()
        == 1
    )


@pytest.mark.parametrize("limit", [None, 7])
def test_scans_match_sequential_reference(spark, limit_groups, limit):
    limit_groups(limit)
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, 1, 1, 1, position]),
            position,
            rng.choice([None] * 9 + [-4, 1, 9]),
        )
        for position in range(120)
    ]
    groups = Groups.of(
        spark.createDataFrame(rows, "key int, place int, value int"), ["key"]
    )
    assert (groups.large is not None) == bool(limit)
    aggregates = {
        "total": sum_before,
        "lowest": min_before,
        "highest": max_before,
        "latest": last_before,
    }
    scanned = (
        scan(
            groups,
            ["place desc"],
            **{name: aggregate("value") for name, aggregate in aggregates.items()},
        )
        .rows()
        .collect()
    )
    assert len(scanned) == len(rows)
    for row in scanned:
        preceding = [
            value
            for key, position, value in rows
            if key == row.key and position > row.place and value is not None
        ]
        assert row[3:] == (
            (sum(preceding), min(preceding), max(preceding), preceding[0])
            if preceding
            else (0, None, None, None)
        )


def test_null_key_can_be_the_only_large_group(spark, limit_groups):
    limit_groups(5)
    groups = Groups.of(
        spark.range(30).selectExpr("IF(id < 3, string(id), NULL) AS key"), ["key"]
    )
    assert (groups.small.count(), groups.large.count()) == (3, 27)


def test_global_row_numbers_have_no_gaps(spark, limit_groups):
    limit_groups(9)
    numbered_df = with_running_aggregates(
        spark.range(100), ["id desc"], before=sum_before("1")
    )
    assert sorted(row.id + row.before for row in numbered_df.collect()) == [99] * 100


@pytest.mark.parametrize("limit", [None, 2])
def test_exact_median(spark, limit_groups, limit):
    limit_groups(limit)
    values = {
        "odd": [9.0, 1.0, 4.0],
        "even": [1.0, 2.0, 8.0, 9.0],
        "tied": [3.0] * 5 + [1.0, 7.0, 8.0],
        None: [2.0],
    }
    rows = [(key, value) for key, group in values.items() for value in (*group, None)]
    medians = exact_median(
        spark.createDataFrame(rows, "key string, value double"), ["key"], "value"
    ).collect()
    assert {row.key: (row.median, row.value_count) for row in medians} == {
        key: (median(group), len(group)) for key, group in values.items()
    }
