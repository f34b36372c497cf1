"""Tests for keyed tables and streams under failures, duplicate delivery and out-of-order data."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from lotflow.incremental.changes import split_into_batches
from lotflow.incremental.replanning import LivePlan
from lotflow.schema import LOT_KEY, MOVE_QTY
from lotflow.session import ROCKSDB_STATE_STORE_CONF
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.tables import load, read_table
from lotflow.streaming.matching import append_matches
from lotflow.streaming.planning import allocate_requests, compute_sender_capacity
from lotflow.streaming.runner import run_available_now, read_file_stream
from lotflow.streaming.stock import (
    POSITION_WEEK_KEY,
    load_supply_files,
    track_weekly_usage,
)
from tests.comparison import assert_same_rows
from tests.samples import RUN_DATE, RUN_START, make_extracts, lot, need, table


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize(("compact_every", "folders_read"), [(2, 2), (16, 5)])
def test_keyed_table_upserts_and_deletes_by_key(
    spark, tmp_path, compact_every, folders_read
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_every)
    assert keyed_table.read() is None
    keyed_table.write(
        0, pairs(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", 3), (None, 4))
    )
    keyed_table.write(
        1,
        pairs(spark, ("b", 5), ("b", 6), (None, 7)),
        cleared=pairs(spark, ("b", 0), ("c", 0), ("d", 0)),
    )
    keyed_table.write(1, pairs(spark, ("a", 99)))
    for version in (2, 3, 4):
        keyed_table.write(version, pairs(spark, ("c", 2 * version)))
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert collect_sorted(reopened.read(before=2)) == [
        ("a", 1),
        ("a", 1),
        ("b", 5),
        ("b", 6),
        (None, 7),
    ]
    assert collect_sorted(reopened.read()) == [
        ("a", 1),
        ("a", 1),
        ("b", 5),
        ("b", 6),
        ("c", 8),
        (None, 7),
    ]
    assert collect_sorted(
        reopened.read(only=pairs(spark, ("d", 0), (None, 0)).select("key"))
    ) == [(None, 7)]
    assert (
        len({Path(file).parent for file in reopened.read().inputFiles()})
        == folders_read
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.write(0, pairs(spark, ("a", 1)))
    failing_df = spark.range(9).selectExpr(
        "'a' AS key", "int(IF(id < 8, id, raise_error('disk full'))) AS value"
    )
    with pytest.raises(PySparkException, match="disk full"):
        keyed_table.write(1, failing_df)
    assert collect_sorted(keyed_table.read()) == [("a", 1)]
    keyed_table.write(1, pairs(spark, ("a", 2)))
    assert collect_sorted(keyed_table.read()) == [("a", 2)]


def test_only_changed_items_are_replanned(spark, tmp_path):
    skus = [{"sku_number": number} for number in (1, 2, 3)]
    supply, demand, lanes = make_extracts(
        spark, [lot("A", **sku) for sku in skus], [need("B", **sku) for sku in skus]
    )
    plan = LivePlan(str(tmp_path), lanes, RUN_DATE)
    plan.start(supply, demand)
    changes = [
        need(
            "B",
            4.0,
            sku_number=2,
            change_id=1,
            changed_at=RUN_START,
            change_type="upsert",
        ),
        need(
            "B",
            None,
            sku_number=3,
            change_id=2,
            changed_at=RUN_START,
            change_type="delete",
        ),
    ]
    for version in (1, 2):
        plan.apply(
            version,
            table(spark, "supply_changes", []),
            table(spark, "demand_changes", changes),
        )
    assert collect_sorted(plan.current().select("sku_number", MOVE_QTY)) == [
        (1, 10),
        (2, 4),
    ]
    _, latest_version_dir = sorted((tmp_path / "moves").iterdir())
    assert {
        row.sku_number for row in read_table(spark, str(latest_version_dir)).collect()
    } == {2, 3}


class FailingTable(KeyedTable):
    """A KeyedTable that can inject a failure after a batch is committed but before the stream checkpoints it."""

    fails_next = False

    def write(self, version, df, cleared=None):
        result = super().write(version, df, cleared)
        if self.fails_next:
            self.fails_next = False
            raise OSError("power cut")
        return result


def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, awkward_dir, awkward_sql, tmp_path
):
    lots = FailingTable(spark, f"{tmp_path}/lots", LOT_KEY)
    quarantine = KeyedTable(spark, f"{tmp_path}/quarantine")

    def run_stream():
        writer = load_supply_files(
            read_file_stream(spark, f"{tmp_path}/inbox", "supply_file_lines"),
            lots,
            quarantine,
        )
        run_available_now(spark, writer, f"{tmp_path}/progress")

    older_batch, newer_batch = split_into_batches(
        load(spark, awkward_dir, "supply_file_lines"), "file_id"
    )
    newer_batch.write.parquet(f"{tmp_path}/inbox")
    run_stream()
    older_batch.write.mode("append").parquet(f"{tmp_path}/inbox")
    lots.fails_next = True
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream()
    run_stream()
    assert_same_rows(lots.read(), awkward_sql.table("stream_supply_files"))
    bad_lines_query = (
        "SELECT file_id, line_no, status FROM ingest_supply_files WHERE status <> 'ok'"
    )
    assert_same_rows(
        quarantine.read().drop("line_text"),
        awkward_sql.query(bad_lines_query, "ingest_supply_files"),
    )


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    load(session, awkward_dir, "usage_transactions").write.parquet(f"{tmp_path}/inbox")
    stream = read_file_stream(session, f"{tmp_path}/inbox", "usage_transactions")
    writer = track_weekly_usage(
        stream, KeyedTable(session, f"{tmp_path}/weeks", POSITION_WEEK_KEY)
    )
    run_available_now(session, writer, f"{tmp_path}/progress")
    assert list(tmp_path.glob("progress/state/**/*.changelog"))
    assert {session.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF} == {None}


@pytest.mark.parametrize("source", ["usage_transactions", "supply_file_lines"])
def test_stream_with_new_checkpoint_rejects_populated_table(
    spark, awkward_dir, tmp_path, source
):
    load(spark, awkward_dir, source).write.parquet(f"{tmp_path}/inbox")

    def run_stream(checkpoint):
        stream = read_file_stream(spark, f"{tmp_path}/inbox", source)
        open_table = partial(KeyedTable, spark)
        if source == "usage_transactions":
            writer = track_weekly_usage(
                stream, open_table(f"{tmp_path}/weeks", POSITION_WEEK_KEY)
            )
        else:
            writer = load_supply_files(
                stream,
                open_table(f"{tmp_path}/lots", LOT_KEY),
                open_table(f"{tmp_path}/quarantine"),
            )
        run_available_now(spark, writer, f"{tmp_path}/{checkpoint}")

    run_stream("first")
    with pytest.raises(StreamingQueryException, match="filled from another checkpoint"):
        run_stream("second")


def test_single_key_lookup_avoids_full_table_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    keyed_table = KeyedTable(session, str(tmp_path), ["key", "id"])
    keyed_table.write(
        0,
        session.range(0, 300_000, 1, 2).selectExpr("xxhash64(id % 30000) AS key", "id"),
    )
    result_df = keyed_table.read(
        only=session.range(1).selectExpr("xxhash64(7L) AS key")
    )
    assert sorted(row.id for row in result_df.collect()) == list(
        range(7, 300_000, 30_000)
    )
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10 <= scan.metrics().apply("numOutputRows").value() < 10_000


def test_table_setting_persists_initial_value(spark, tmp_path):
    assert [
        KeyedTable(spark, str(tmp_path)).setting("salts", default)
        for default in ("4", "9")
    ] == ["4", "4"]


def test_floating_point_residual_demand_is_not_allocated(spark):
    senders = compute_sender_capacity(
        table(spark, "supply_lots", [lot("A", limit=0.2), lot("B", limit=5.0)])
    )
    routes = spark.createDataFrame(
        [], "source_branch string, destination_branch string"
    )
    first_request, repeat_request = (
        table(spark, "demand_changes", [need("C", 0.9, change_id=number)])
        for number in (1, 2)
    )
    prior_grants = allocate_requests(first_request, senders, routes, None)
    assert 0 < 0.9 - sum(row.granted_qty for row in prior_grants.collect()) < 1e-15
    assert allocate_requests(repeat_request, senders, routes, prior_grants).isEmpty()


def test_match_state_size_is_independent_of_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 9)
    change = {
        "change_id": 1,
        "change_type": "upsert",
        "changed_at": RUN_START,
        "received_at": RUN_START,
    }
    feeds = {
        "supply_changes": lot("A", units=None, days=None, unit_cost_pmar_amount=None),
        "demand_changes": need("B"),
    }
    for name, row in feeds.items():
        table(session, name, [row | change]).write.parquet(f"{tmp_path}/{name}")
    matches = KeyedTable(session, f"{tmp_path}/matches")
    writer = append_matches(
        *(read_file_stream(session, f"{tmp_path}/{name}", name) for name in feeds),
        matches,
    )
    query = (
        writer.option("checkpointLocation", f"{tmp_path}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert matches.read().count() == 1
    # Five state rows: two change IDs, the supply row in its time bucket, and the demand row in the two it spans.
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 5
    )


@pytest.mark.parametrize("repeats_within", [None, "60 days"])
def test_redelivered_rows_are_deduplicated_after_crash(
    spark, awkward_dir, awkward_sql, tmp_path, repeats_within
):
    weekly_usage = FailingTable(spark, f"{tmp_path}/weeks", POSITION_WEEK_KEY)
    transactions = load(spark, awkward_dir, "usage_transactions")

    def append_and_process(df):
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = read_file_stream(spark, f"{tmp_path}/inbox", "usage_transactions")
        run_available_now(
            spark,
            track_weekly_usage(stream, weekly_usage, repeats_within),
            f"{tmp_path}/progress",
        )

    first_batch, second_batch, _ = split_into_batches(transactions, count=3)
    append_and_process(first_batch)
    weekly_usage.fails_next = True
    with pytest.raises(StreamingQueryException, match="power cut"):
        append_and_process(second_batch)
    append_and_process(transactions)
    assert_same_rows(weekly_usage.read(), awkward_sql.table("stream_weekly_usage"))
