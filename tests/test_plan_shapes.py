"""Tests for the physical plan shapes that large inputs rely on. Auto-broadcast is disabled to simulate that scale."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from lotflow.incremental.changes import MergedExtract
from lotflow.operators import fan_out, joins
from lotflow.operators.candidates import build_planning_model
from lotflow.operators.groups import map_in_arrow_packed
from lotflow.operators.joins import join_summary, semi_join_null_safe
from lotflow.operators.moves import allocate_candidates
from lotflow.plans import steps
from lotflow.plans.rationing import ration_scarce_items
from lotflow.plans.standard import compute_guarded_moves, ranked_candidates
from lotflow.plans.variants import allocate_net_of_own_demand
from lotflow.reports.orders import with_order_lanes
from lotflow.reports.plan_value import top_moves_per_branch
from lotflow.reports.quality import find_duplicate_keys
from lotflow.reports.usage import usage_figures
from lotflow.session import MAX_GROUP_ROWS_KEY, run_concurrently
from lotflow.sources import files
from lotflow.sources.extracts import load_extracts
from lotflow.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    delete_materialized,
    get_checkpoint_dir,
    short_lived_steps,
)
from lotflow.sources.tables import load
from lotflow.streaming.runner import deduplicate_locally
from tests.samples import (
    RUN_DATE,
    RUN_START,
    make_extracts,
    lane,
    lot,
    need,
    table,
    write_tables,
)


@pytest.fixture
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_planning_prunes_columns_and_calls_python_once(large, small_dir, plan_of):
    plan = plan_of(compute_guarded_moves(load_extracts(large, small_dir), RUN_DATE))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython|safety_stock", plan
    )
    assert plan.count("MapInArrow") == 1
    assert "IsNotNull(sku_number)" in plan


def test_candidates_are_passed_to_python_in_four_columns(spark, plan_of):
    plan = plan_of(
        compute_guarded_moves(make_extracts(spark, [lot("A")], [need("B")]), RUN_DATE)
    )
    assert re.search(r"MapInArrow .*?\((.*?)\)#", plan)[1].count("#") == 4


@pytest.mark.parametrize("width", [1, 3, 6])
def test_packed_columns_round_trip(spark, width):
    values = [
        ("a", 1.5, 1, "", None, True),
        (None, None, None, None, None, None),
        ("", -0.0, 2, "é", 1e999, False),
    ]
    df = spark.createDataFrame(
        values * 3, "a string, b double, c bigint, d string, e double, f boolean"
    )
    df = df.select(df.columns[:width])
    assert repr(map_in_arrow_packed(df, iter, df.schema).collect()) == repr(
        df.collect()
    )


def test_candidates_are_not_shuffled_when_lanes_table_is_small(
    spark, small_dir, plan_of
):
    extracts = load_extracts(spark, small_dir)
    plan = plan_of(
        compute_guarded_moves(
            extracts._replace(demand=extracts.demand.hint("merge")), RUN_DATE
        )
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_candidates_are_not_sorted_after_join(spark, plan_of):
    extracts = make_extracts(spark, [lot("A")], [need("B")], [lane("A", "B")])
    plan = plan_of(
        compute_guarded_moves(
            extracts._replace(demand=extracts.demand.hint("merge")), RUN_DATE
        )
    )
    assert "Sort [" not in plan[: plan.index("SortMergeJoin")]


@pytest.mark.parametrize(
    "job",
    [
        steps.candidates_with_moves,
        steps.candidates_with_move_counts,
        steps.move_report,
    ],
)
def test_wide_candidates_are_joined_only_to_lanes(large, tmp_path, plan_of, job):
    data_dir = write_tables(
        tmp_path,
        supply_lots=[lot("A")],
        branch_demand=[need("B", 4.0), need("C"), need("D")],
    )
    report_df = job(large, data_dir)
    pair_joins = re.findall(
        r"Join \[[^]]*destination_branch_code.*", plan_of(report_df)
    )
    assert len(pair_joins) == 1 and "to_branch" in pair_joins[0]
    actual = {
        row.destination_branch_code: row.optimized_move_qty
        for row in report_df.collect()
    }
    assert actual == {"B": 4, "C": 6, "D": None}


def test_move_report_shuffles_wide_lots_once(large, tmp_path, plan_of):
    report_df = steps.move_report(
        large, write_tables(tmp_path, supply_lots=[lot("A")], branch_demand=[need("B")])
    )
    plan_above_scan = re.split(r".*FileScan.*lot_status_code", plan_of(report_df))[0]
    assert (
        "Join" in plan_above_scan
        and plan_above_scan.count("Exchange hashpartitioning(sku_number") == 1
    )


@pytest.mark.parametrize("limit", [None, 5])
def test_moves_are_reported_under_every_sku_source_regardless_of_group_size(
    spark, tmp_path, limit_groups, limit
):
    limit_groups(limit)
    lots = [
        lot("A"),
        lot("A"),
        lot("A", None),
        lot("D", units=0),
        lot("A", units=3, sku_source="Y"),
    ]
    data_dir = write_tables(
        tmp_path,
        supply_lots=lots,
        branch_demand=[need("B"), need("C"), need("B", sku_source="Y")],
    )
    columns = [
        "destination_branch_code",
        "optimized_move_qty",
        "optimized_row_count_by_sku_branch",
    ]
    actual = Counter(steps.move_report(spark, data_dir).select(columns).collect())
    assert actual == {
        ("B", 10, 6): 3,
        ("B", 3, 6): 3,
        ("B", None, 6): 1,
        ("C", None, 6): 3,
    }


def test_attaching_moves_to_lots_reuses_candidate_join_shuffle(
    large, tmp_path, plan_of
):
    data_dir = write_tables(tmp_path, supply_lots=[lot("A")], branch_demand=[need("B")])
    plan = plan_of(steps.candidates_with_moves(large, data_dir))
    assert (
        plan.count("Exchange hashpartitioning(sku_number")
        == plan.count("Sort [sku_number")
        == 2
    )


def test_large_item_moves_are_not_grouped_with_small_item_sharing_sku_number(
    spark, tmp_path, monkeypatch, limit_groups
):
    limit_groups(20)
    captured, union_all = [], fan_out.union_all
    monkeypatch.setattr(
        fan_out,
        "union_all",
        lambda dfs: captured.append(union_all(dfs)) or captured[-1],
    )
    lots = [
        *(lot("A", f"L{i}", units=1) for i in range(30)),
        lot("A", "L0", units=3, sku_source="Y"),
    ]
    demand = [
        need("B"),
        need("B", sku_source="Y"),
        need("C", sku_source="Y"),
        need("D", sku_source=None),
    ]
    data_dir = write_tables(
        tmp_path,
        supply_lots=[*lots, lot("A", "L0", sku_source=None)],
        branch_demand=demand,
    )
    report_df = steps.candidates_with_moves(spark, data_dir)
    actual = Counter(
        report_df.select("destination_branch_code", "optimized_move_qty").collect()
    )
    assert actual == {("B", 1): 31, ("B", 3): 2, ("C", None): 1}
    (unsplit_groups_df,) = captured
    assert (
        unsplit_groups_df.groupBy("sku_number").count().filter("count > 20").collect()
        == []
    )


def test_own_demand_is_computed_once_and_not_joined_for_item_sizing(
    spark, monkeypatch, plan_of
):
    plans, pin_keys = [], fan_out.pin_keys
    monkeypatch.setattr(
        joins, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    monkeypatch.setattr(
        fan_out, "pin_keys", lambda df: plans.append(plan_of(df)) or pin_keys(df)
    )
    moves = allocate_net_of_own_demand(
        make_extracts(spark, [lot("A")], [need("A", 4.0), need("B")]), RUN_DATE
    ).collect()
    assert [(row.destination_branch, row.optimized_move_qty) for row in moves] == [
        ("B", 6)
    ]
    assert len(plans) == 3 and "Join" not in "".join(plans)


def test_merging_changes_uses_single_join(spark, tmp_path, monkeypatch, plan_of):
    demand = MergedExtract.of_demand(spark, str(tmp_path))
    demand.start(table(spark, "branch_demand", [need("A"), need("B")]))
    write, plans = demand.table.write, []
    monkeypatch.setattr(
        demand.table,
        "write",
        lambda table_version, df: plans.append(plan_of(df)) or write(table_version, df),
    )
    for version, change_id in enumerate([1, 3, 2], start=1):
        change = need(
            "A",
            float(change_id),
            change_id=change_id,
            changed_at=RUN_START,
            change_type="upsert",
        )
        demand.merge(version, table(spark, "demand_changes", [change]))
    assert {
        row.branch_code: row.max_available_to_receive for row in demand.rows().collect()
    } == {"A": 3, "B": 100}
    assert [plan.count("Join ") for plan in plans] == [1, 1, 1]


def test_rationing_reuses_materialized_candidates_without_rejoining(large, plan_of):
    moves = ration_scarce_items(
        make_extracts(large, [lot("A")], [need("B"), need("C")]), RUN_DATE
    )
    assert "Join" not in plan_of(moves)
    assert {
        row.destination_branch: row.optimized_move_qty for row in moves.collect()
    } == {"B": 5, "C": 5}


def test_large_item_allocations_are_not_broadcast_regardless_of_file_size(
    spark, limit_groups, plan_of
):
    limit_groups(20)
    extracts = make_extracts(
        spark, [lot("A", f"L{i}") for i in range(30)], [need("B", 15.0)]
    )
    allocated = allocate_candidates(build_planning_model(extracts, RUN_DATE))
    assert re.findall(r"(\w+Join) \[standing", plan_of(allocated)) == ["SortMergeJoin"]
    assert sorted(row.optimized_move_qty for row in allocated.collect()) == [
        *[0] * 28,
        5,
        10,
    ]


@pytest.fixture
def skewed(large):
    """Return a DataFrame with a third of its rows on one hot key, enough to exceed the session's AQE skew threshold."""
    large.conf.set("spark.sql.shuffle.partitions", 30)
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    return large.range(0, 90_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id % 3000) AS key", "xxhash64(id) AS value"
    )


def test_join_summary_uses_skew_join_for_hot_key(skewed, plan_of):
    joined = join_summary(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 90_000
    assert "skew=true" in plan_of(joined)


def test_duplicate_key_audit_uses_skew_join_for_hot_key(skewed, plan_of):
    audit = find_duplicate_keys(skewed, ["key"])
    assert max(row.row_count for row in audit.collect()) == 30_000
    assert "skew=true" in plan_of(audit)


def test_semi_join_deduplicates_hot_key_before_shuffle(large, skewed, plan_of):
    matched = semi_join_null_safe(large.range(5).toDF("key"), skewed, ["key"])
    assert sorted(row.key for row in matched.collect()) == [0, 1, 2, 4]
    assert re.search(r"Exchange .*\n.*HashAggregate", plan_of(matched))


def test_local_deduplication_avoids_shuffle(large, plan_of):
    deduplicated = deduplicate_locally(
        large.range(0, 9_000, 1, 3).selectExpr("IF(id % 3 = 0, 0, id) AS txn_id"),
        "txn_id",
    )
    assert sorted(row.txn_id for row in deduplicated.collect()) == [
        0,
        0,
        0,
        *(txn for txn in range(9_000) if txn % 3),
    ]
    assert "Exchange" not in plan_of(deduplicated)


def test_order_lane_lookup_uses_equi_join(large, small_dir, plan_of):
    plan = plan_of(
        with_order_lanes(
            load(large, small_dir, "transfer_orders"),
            load(large, small_dir, "supply_lanes"),
        )
    )
    assert re.search("SortMergeJoin .* LeftOuter", plan)


def test_order_lane_lookup_uses_skew_join_without_duplicating_orders(
    large, skewed, plan_of
):
    run_date_expr = f"DATE '{RUN_DATE}' AS run_date"
    orders = skewed.selectExpr(
        "string(key) AS source_branch",
        "string(key % 2) AS destination_branch",
        run_date_expr,
        "value",
    )
    overlapping_lanes = table(
        large,
        "supply_lanes",
        [lane("0", "0"), lane("0", "0", "2025-06-01", "2025-07-01")],
    )
    flagged = with_order_lanes(orders, overlapping_lanes)
    assert Counter(row.active_lane_flag for row in flagged.collect()) == {
        1: 30_000,
        0: 60_000,
    }
    assert "skew=true" in plan_of(flagged)


def test_candidate_lane_lookup_uses_skew_join_when_lanes_are_not_broadcast(
    large, skewed, plan_of
):
    large.conf.set(MAX_GROUP_ROWS_KEY, 1_000)
    lots = [lot(f"B{row.key}", f"L{row.value}") for row in skewed.take(30_000)]
    candidates = build_planning_model(
        make_extracts(large, lots, [need("Z")], [lane("B0", "Z")]), RUN_DATE
    ).large
    assert Counter(row.active_lane_flag for row in candidates.collect()) == {
        1: 10_000,
        0: 20_000,
    }
    assert "skew=true" in plan_of(candidates)


def test_ranking_avoids_global_sort(large, small_dir, plan_of):
    assert not re.search(
        "SinglePartition|rangepartitioning",
        plan_of(ranked_candidates(large, small_dir)),
    )


def test_top_moves_applies_partial_limit_before_shuffle(large, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(top_moves_per_branch(large, small_dir))
    )


def test_trailing_year_filter_is_pushed_down(large, small_dir, plan_of):
    assert "GreaterThanOrEqual(used_at" in plan_of(usage_figures(large, small_dir))


def test_intermediate_results_stay_in_checkpoint_dir_until_scope_exits(spark):
    unscoped_files = materialize(spark.range(3)).inputFiles()
    with short_lived_steps(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in unscoped_files + scoped_files
    )
    assert [
        file for file in unscoped_files + scoped_files if files.exists(spark, file)
    ] == unscoped_files


def test_materialize_with_cleanup_keeps_only_final_result_until_deleted(spark):
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    result = materialize_with_cleanup(spark, build)
    assert result.count() == 2 and not any(
        files.exists(spark, file) for file in intermediates[0].inputFiles()
    )
    delete_materialized(result)
    assert not any(files.exists(spark, file) for file in result.inputFiles())


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
