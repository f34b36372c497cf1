"""Tests for the outputs that jobs write to storage in addition to the DataFrames they return."""

from datetime import timedelta

from lotflow.functions.columns import union_all
from lotflow.incremental.history import DemandHistory
from lotflow.incremental.proposals import OrderBook, aggregate_proposals
from lotflow.plans.standard import compute_guarded_moves
from lotflow.reports.quality import VALIDATION_RULES, validate
from lotflow.sources.supply_files import REQUIRED_COLUMNS, ingest
from lotflow.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.samples import RUN_DATE, RUN_START, make_extracts, lot, need, table


def test_union_of_passed_and_quarantined_rows_equals_input(spark, tmp_path):
    supply = table(
        spark,
        "supply_lots",
        [lot("A"), lot("A"), lot("B", units=None), lot(" C", None, units=-1)],
    )
    validate(supply, VALIDATION_RULES["supply_lots"], str(tmp_path))
    passed, quarantined = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("passed", "quarantine")
    )
    assert [row.broken_rules for row in quarantined.collect()] == [
        ["padded_code", "negative_capacity", "missing_lot"]
    ]
    assert_same_rows(union_all([passed, quarantined.drop("broken_rules")]), supply)


def test_ingest_quarantines_malformed_lines_and_does_not_truncate_long_lines(
    spark, tmp_path
):
    # Synthetic input; the last two lines are intentionally malformed.
    long_lot_number = 'a,"' * 100_000
    valid_line = (
        '7,X,0145,"'
        + long_lot_number.replace('"', '""')
        + '",P1,"1,200",2026-01-31 08:00,9,4,"",5'
    )
    lines = [
        ",".join(REQUIRED_COLUMNS),
        valid_line,
        "",
        valid_line + ",",
        '7,X,"' + "b" * 100_000,
    ]
    rows = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
    ingest(
        table(spark, "supply_file_lines", rows),
        f"{tmp_path}/lots",
        f"{tmp_path}/quarantine",
    )
    (ingested,) = read_table(spark, f"{tmp_path}/lots").collect()
    assert (
        ingested.branch_code,
        ingested.lot_number,
        ingested.unit_cost_pmar_amount,
    ) == ("0145", long_lot_number, None)
    quarantined = sorted(read_table(spark, f"{tmp_path}/quarantine").collect())
    assert quarantined == [(1, 4, lines[3], "bad_line"), (1, 5, lines[4], "bad_line")]


def test_publish_is_idempotent_and_can_reinstate_withdrawn_order(spark, tmp_path):
    def make_proposals(*receivers):
        extracts = make_extracts(
            spark, [lot("A")], [need(branch, 5.0) for branch in receivers]
        )
        return aggregate_proposals(compute_guarded_moves(extracts, RUN_DATE))

    def collect_order_states():
        return sorted(
            order_book.table.read()
            .select("order_id", "destination_branch", "order_state")
            .collect()
        )

    order_book = OrderBook(spark, str(tmp_path))
    order_book.start(table(spark, "transfer_orders", []))
    for version in (1, 2):
        order_book.publish(version, make_proposals("B", "C"), RUN_DATE)
    assert read_table(spark, str(max(tmp_path.iterdir()))).isEmpty()
    order_book.publish(3, make_proposals("C"), RUN_DATE)
    assert collect_order_states() == [(1, "B", "withdrawn"), (2, "C", "proposed")]
    order_book.publish(4, make_proposals("B", "D"), RUN_DATE)
    assert collect_order_states() == [
        (1, "B", "proposed"),
        (2, "C", "withdrawn"),
        (3, "D", "proposed"),
    ]


def test_late_change_splits_version_and_turns_no_op_change_into_new_version(
    spark, tmp_path
):
    def make_changes(*hours_and_units):
        rows = [
            need(
                "B",
                units,
                change_id=hour,
                changed_at=RUN_START + timedelta(hours=hour),
                change_type="upsert",
            )
            for hour, units in hours_and_units
        ]
        return table(spark, "demand_changes", rows)

    def collect_versions():
        return sorted(
            history.versions()
            .select("change_id", "max_available_to_receive", "is_current")
            .collect()
        )

    history = DemandHistory(spark, str(tmp_path))
    history.merge(0, make_changes((1, 5.0), (3, 5.0)))
    assert collect_versions() == [(1, 5, True)]
    history.merge(1, make_changes((2, 9.0)))
    assert collect_versions() == [(1, 5, False), (2, 9, False), (3, 5, True)]
