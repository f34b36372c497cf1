"""Streaming jobs for incremental replanning, shortage alerts and first-come, first-served allocation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.incremental.replanning import LivePlan, create_live_plan
from lotflow.kernels.ledgers import Ledger, Rules
from lotflow.operators.allocation import allocate
from lotflow.operators.candidates import prepare_lots, prepare_needs
from lotflow.operators.fan_out import fan_out_join
from lotflow.operators.groups import Groups
from lotflow.operators.joins import semi_join_with_pushdown
from lotflow.operators.lanes import active_pairs, rename_to_route_keys
from lotflow.operators.scans import last_before, max_before, scan
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import (
    DESTINATION_KEY,
    ITEM_KEY,
    LOT_KEY,
    MOVE_QTY,
    POSITION_KEY,
    ROUTE_KEY,
    SOURCE_KEY,
)
from lotflow.sources.extracts import load_extracts
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import EXTRACT_DATE
from lotflow.streaming.runner import deduplicate_stream, create_merge_sink, replay

LOT_CHANGE_KEY = [*LOT_KEY, "change_id"]

# Each grant is capped by the request's unfilled quantity and the sender's stock; senders with a lane take priority.
_FIRST_COME_RULES = Rules(
    ledgers=[
        Ledger("request", ["change_id"], "asked_qty", "asked_qty"),
        Ledger("source", SOURCE_KEY, "stock", "stock"),
    ],
    order=["change_id", "has_lane desc", "source_branch"],
)


def keep_plan_current(
    supply_changes: DataFrame, demand_changes: DataFrame, plan: LivePlan
) -> DataStreamWriter:
    """Replace the stored moves for the items affected by each micro-batch of supply or demand changes."""
    changes = union_all(
        [
            with_columns(supply_changes, is_supply="true"),
            with_columns(demand_changes, is_supply="false"),
        ]
    )

    def merge_batch(version: int, batch: DataFrame) -> None:
        plan.apply(version, batch.filter("is_supply"), batch.filter("NOT is_supply"))

    return create_merge_sink(
        changes, merge_batch, plan.supply.table, plan.demand.table, plan.moves
    )


def watch_planned_lots(
    changes: DataFrame,
    planned: DataFrame,
    readings: KeyedTable,
    repeats_within: str | None = None,
) -> DataStreamWriter:
    """Record every change to a `planned` lot in `readings`, setting `alert_kind` when a shortage starts or ends.

    Late changes are merged into the lot's history in event-time order, and any affected alerts are corrected.
    `readings` is keyed by `LOT_CHANGE_KEY`.
    """
    is_short = "available_qty < planned_qty"

    def merge_batch(version: int, batch: DataFrame) -> None:
        new_readings = batch.join(planned, LOT_KEY).selectExpr(
            "change_id",
            "changed_at",
            *LOT_KEY,
            "string(NULL) AS alert_kind",
            "planned_qty",
            "available_qty",
        )
        history = materialize(
            readings.together_with(
                with_columns(new_readings, is_new="true"), LOT_KEY, before=version
            )
        )
        with_previous_status = scan(
            Groups.of(history, LOT_KEY),
            ["changed_at", "change_id"],
            was_short=last_before(is_short),
        )
        alert_expr = f"IF(({is_short}) = (was_short IS TRUE), NULL, IF({is_short}, 'short', 'recovered'))"
        upserts = with_previous_status.rows().filter(
            f"is_new OR NOT (alert_kind <=> {alert_expr})"
        )
        readings.write(
            version,
            with_columns(upserts, alert_kind=alert_expr).selectExpr(
                *new_readings.columns
            ),
        )

    available_qty_expr = (
        "IF(change_type = 'delete', 0D, net_available_after_unallocated_so)"
    )
    valid_changes = with_columns(
        prepare_lots(changes), available_qty=available_qty_expr
    ).dropna(subset=[*LOT_KEY, "available_qty"])
    return create_merge_sink(
        deduplicate_stream(valid_changes, "change_id", repeats_within),
        merge_batch,
        readings,
    )


def compute_sender_capacity(supply: DataFrame) -> DataFrame:
    """Return each sender's capacity per item: the largest `max_available_to_move` across its lots, if positive."""
    senders = (
        prepare_lots(supply)
        .dropna(subset=POSITION_KEY)
        .groupBy(*ITEM_KEY, *named_columns(source_branch="branch_code"))
    )
    return senders.agg(*named_columns(stock="max(max_available_to_move)")).filter(
        "stock > 0"
    )


def allocate_requests(
    requests: DataFrame,
    senders: DataFrame,
    routes: DataFrame,
    prior_grants: DataFrame | None,
) -> DataFrame:
    """Allocate the stock remaining after `prior_grants` to demand upserts, in `change_id` order.

    A request that is not fully filled has exhausted every sender that could supply its branch. Each
    request can therefore treat earlier ones as filled and ask only for the increase over them. This
    reduces the batch to a standard greedy allocation, which scales to any number of rows per item.
    """
    demand = prepare_needs(requests).selectExpr(
        "change_id",
        *ITEM_KEY,
        "branch_code AS destination_branch",
        "max_available_to_receive AS need",
    )
    senders = semi_join_with_pushdown(senders, requests, ITEM_KEY)
    if prior_grants is not None:
        # Treat the total already granted to a branch as a request for that quantity preceding this batch.
        demand = union_all(
            [
                demand,
                prior_grants.groupBy(*DESTINATION_KEY).agg(
                    *named_columns(need="sum(granted_qty)")
                ),
            ]
        )
        remaining_stock = prior_grants.groupBy(*SOURCE_KEY).agg(
            *named_columns(remaining="min(source_left)")
        )
        senders = with_columns(
            senders.join(remaining_stock, SOURCE_KEY, "left"),
            stock="least(stock, remaining)",
        )
    by_destination = Groups.of(
        with_columns(demand, is_new="change_id IS NOT NULL"), DESTINATION_KEY
    )
    demand = scan(
        by_destination, ["is_new", "change_id"], covered=max_before("need")
    ).rows()
    # Fractional grants can sum to slightly less than the demand they filled; don't count that rounding error as new demand.
    demand_increases = demand.filter(
        "is_new AND need > greatest(covered, 0D) * (1 + 1e-12)"
    )
    net_requests = materialize(
        with_columns(demand_increases, asked_qty="need - greatest(covered, 0D)")
    )
    lanes = with_columns(routes, has_lane="true")
    candidates = fan_out_join(net_requests, senders, ITEM_KEY).map(
        lambda df: df.filter("source_branch <> destination_branch").join(
            lanes, ROUTE_KEY, "left"
        )
    )
    grants = allocate(
        candidates,
        _FIRST_COME_RULES,
        ["change_id", *ITEM_KEY, *ROUTE_KEY, MOVE_QTY, "source_left"],
        moves_only=True,
    )
    return with_columns(
        grants, source_left=f"source_left - {MOVE_QTY}"
    ).withColumnRenamed(MOVE_QTY, "granted_qty")


def grant_first_come(
    changes: DataFrame,
    senders: DataFrame,
    routes: DataFrame,
    grants: KeyedTable,
    repeats_within: str | None = None,
) -> DataStreamWriter:
    """Allocate stock to each micro-batch of requests and append the results to `grants`.

    A table nested in the `grants` directory holds running totals per item and route, so each batch reads
    only the balances for its items. `senders` should be stored in files sorted by item.

    Grants are never revoked, so a request in a later batch is served later regardless of its `change_id`.
    """
    balances = KeyedTable(
        grants.spark, f"{grants.folder}/_balances", [*ITEM_KEY, *ROUTE_KEY]
    )

    def merge_batch(version: int, batch: DataFrame) -> None:
        stored_balances = balances.read(before=version, only=batch.select(*ITEM_KEY))
        prior_grants = None if stored_balances is None else materialize(stored_balances)
        batch_grants = grants.write(
            version, allocate_requests(batch, senders, routes, prior_grants)
        )
        grouped_grants = (
            batch_grants
            if prior_grants is None
            else union_all([batch_grants, prior_grants])
        ).groupBy(*balances.keys)
        aggregations = named_columns(
            granted_qty="sum(granted_qty)",
            source_left="min(source_left)",
            new_grants="count(change_id)",
        )
        balances.write(
            version,
            grouped_grants.agg(*aggregations)
            .filter("new_grants > 0")
            .drop("new_grants"),
        )

    requests = changes.filter("change_type <> 'delete'").dropna(subset=POSITION_KEY)
    return create_merge_sink(
        deduplicate_stream(requests, "change_id", repeats_within),
        merge_batch,
        grants,
        balances,
    )


def stream_replan(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Incrementally update the stored plan from the supply and demand change streams."""
    plan = create_live_plan(spark, data_dir, run_date)
    replay(
        spark,
        data_dir,
        ["supply_changes", "demand_changes"],
        partial(keep_plan_current, plan=plan),
    )
    return plan.current()


def stream_broken_move_alerts(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Emit alerts when a lot's available quantity drops below its planned quantity, and when it recovers."""
    moves = compute_guarded_moves(
        load_extracts(spark, data_dir), run_date
    ).withColumnRenamed("source_branch", "branch_code")
    planned = materialize(
        moves.groupBy(*LOT_KEY).agg(*named_columns(planned_qty=f"sum({MOVE_QTY})"))
    )
    readings = KeyedTable(spark, new_scratch_path(spark, "alerts"), LOT_CHANGE_KEY)
    replay(
        spark,
        data_dir,
        ["supply_changes"],
        partial(watch_planned_lots, planned=planned, readings=readings),
    )
    return readings.read().filter("alert_kind IS NOT NULL")


def stream_first_come_allocation(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Allocate stock to incoming demand on a first-come, first-served basis."""
    supply, _, lanes = load_extracts(spark, data_dir).for_planning()
    grants = KeyedTable(spark, new_scratch_path(spark, "grants"))
    senders = materialize(
        compute_sender_capacity(supply).sortWithinPartitions(*ITEM_KEY)
    )
    routes = materialize(rename_to_route_keys(active_pairs(lanes, run_date)))
    job = partial(grant_first_come, senders=senders, routes=routes, grants=grants)
    replay(spark, data_dir, ["demand_changes"], job, arrival="change_id")
    return grants.read()
