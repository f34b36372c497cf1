"""Publish a plan as transfer orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.operators.scans import with_global_row_number
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import MOVE_QTY, SOURCE_KEY
from lotflow.session import run_concurrently
from lotflow.sources.extracts import load_extracts
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import EXTRACT_DATE, load

# Orders don't include a lot's pick location.
PROPOSAL_KEY = [*SOURCE_KEY, "lot_number", "destination_branch"]


def aggregate_proposals(moves: DataFrame) -> DataFrame:
    """Sum a plan's move quantities across locations as `proposed_qty`."""
    return moves.groupBy(*PROPOSAL_KEY).agg(
        *named_columns(proposed_qty=f"sum({MOVE_QTY})")
    )


class OrderBook:
    """Transfer orders stored in `folder`, each with an `order_state`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["order_id"])

    def start(self, orders: DataFrame) -> None:
        """Write the existing orders as version 0."""
        self.table.write(
            0,
            with_columns(
                orders, order_state="IF(decision IS NULL, 'proposed', 'decided')"
            ),
        )

    def publish(self, version: int, proposals: DataFrame, run_date: date) -> None:
        """Update, withdraw and insert pending orders to match `proposals`.

        Each proposal updates the latest pending order with the same key, or is inserted as a new order.
        Decided orders are never modified, and only changed orders are written.
        """
        orders = self.table.read(before=version)
        pending = orders.filter("decision IS NULL")
        latest_pending = pending.groupBy(*PROPOSAL_KEY).agg(
            *named_columns(order_id="max(order_id)")
        )
        upserts = materialize(proposals.join(latest_pending, PROPOSAL_KEY, "left"))
        update_exprs = {
            "run_date": f"DATE '{run_date}'",
            "ordered_qty": "proposed_qty",
            "order_state": "'proposed'",
        }

        joined = pending.join(
            upserts.select("order_id", "proposed_qty"), "order_id", "left"
        )
        is_current = " AND ".join(
            f"{name} = {value}" for name, value in update_exprs.items()
        )
        to_update = joined.filter(f"proposed_qty IS NOT NULL AND NOT ({is_current})")
        to_withdraw = joined.filter(
            "proposed_qty IS NULL AND order_state <> 'withdrawn'"
        )
        changes = [
            with_columns(to_update, **update_exprs),
            with_columns(to_withdraw, order_state="'withdrawn'"),
        ]

        to_insert = upserts.filter("order_id IS NULL")
        if not to_insert.isEmpty():
            max_order_id = orders.selectExpr("coalesce(max(order_id), 0)").first()[0]
            numbered = with_global_row_number(to_insert, PROPOSAL_KEY, "place")
            changes.append(
                with_columns(
                    numbered, order_id=f"{max_order_id}L + place", **update_exprs
                )
            )
        self.table.write(version, union_all(changes).selectExpr(*orders.columns))


def publish_transfer_proposals(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Merge the guarded plan into a stored copy of the orders, and return the result.

    The plan is published twice. Publishing is idempotent, so the second run is a no-op.
    """
    order_book = OrderBook(spark, new_scratch_path(spark, "orders"))
    proposals, _ = run_concurrently(
        spark,
        lambda: materialize(
            aggregate_proposals(
                compute_guarded_moves(load_extracts(spark, data_dir), run_date)
            )
        ),
        lambda: order_book.start(load(spark, data_dir, "transfer_orders")),
    )
    for version in (1, 2):
        order_book.publish(version, proposals, run_date)
    return order_book.table.read().selectExpr(
        "order_id", "run_date", *PROPOSAL_KEY, "ordered_qty", "decision", "order_state"
    )
