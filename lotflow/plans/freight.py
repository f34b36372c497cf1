"""Plans with freight constraints: transit time, minimum shipment size, and no reversal of recent transfers."""

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.calendar import utc_midnight, within_days
from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.operators.candidates import build_planning_model
from lotflow.operators.joins import join_summary, semi_join_null_safe
from lotflow.operators.moves import GUARDED_RULES, choose_moves
from lotflow.operators.remainders import (
    PRERANKED_RULES,
    get_remaining_candidates,
    serve_candidates,
    get_usable_candidates,
)
from lotflow.operators.scans import exact_median
from lotflow.reports.orders import TRANSIT_HOURS_EXPR
from lotflow.schema import (
    ITEM_KEY,
    MOVE_KEY,
    MOVE_QTY,
    POSITION_KEY,
    QTY_TOLERANCE,
    ROUTE_KEY,
)
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize, delete_materialized
from lotflow.sources.tables import EXTRACT_DATE, load

logger = logging.getLogger(__name__)

_MOVE_OUTPUT_COLUMNS = [*MOVE_KEY, MOVE_QTY]

# Allocate unused routes first, in descending order of potential volume, then the routes already in use.
_LARGEST_SHIPMENT_FIRST_RULES = replace(
    PRERANKED_RULES,
    order=["is_in_use", "shipment_qty desc", *ROUTE_KEY, *PRERANKED_RULES.order],
)


def compute_median_transit_days(orders: DataFrame, run_date: date) -> DataFrame:
    """Compute each route's median `transit_days`, rounded up, from deliveries before the run date."""
    transit_hours = orders.filter(
        f"delivered_at < {utc_midnight(run_date)}"
    ).selectExpr(*ROUTE_KEY, f"{TRANSIT_HOURS_EXPR} AS hours")
    return exact_median(transit_hours, ROUTE_KEY, "hours").selectExpr(
        *ROUTE_KEY, "ceil(median / 24) AS transit_days"
    )


def allocate_with_expiry_margin(
    extracts: Extracts,
    transit_times: DataFrame,
    run_date: date,
    margin_days: int,
    untried_route_days: int,
) -> DataFrame:
    """Compute the guarded plan, excluding moves that would arrive with less than `margin_days` of shelf life.

    `transit_times` provides `transit_days` for each known route. Lots with no expiry date are eligible
    on every route, and their `days_on_arrival` is null.
    """
    transit_times = materialize(transit_times)

    def with_days_on_arrival(candidates: DataFrame) -> DataFrame:
        with_transit_days = candidates.join(transit_times, ROUTE_KEY, "left").fillna(
            {"transit_days": untried_route_days}
        )
        return with_columns(
            with_transit_days, days_on_arrival="days_to_dnsa - transit_days"
        )

    model = build_planning_model(extracts, run_date).map(with_days_on_arrival)
    rules = replace(
        GUARDED_RULES,
        eligible=f"days_on_arrival IS NULL OR days_on_arrival >= {margin_days}",
    )
    return choose_moves(
        model, rules, [*_MOVE_OUTPUT_COLUMNS, "transit_days", "days_on_arrival"]
    )


def allocate_without_returns(
    extracts: Extracts, orders: DataFrame, run_date: date, days: int
) -> DataFrame:
    """Compute the guarded plan, excluding moves back to a branch that supplied the item in the last `days` days.

    Excluded destinations are stored as an array on each lot, bounded by the number of branches.
    Joining the orders to the candidates instead would shuffle every candidate.
    """
    supply, demand, lanes = extracts.for_planning()
    recent_orders = orders.filter(
        within_days("delivered_at", run_date - timedelta(days=days), run_date)
    )
    deliveries = recent_orders.groupBy(
        *ITEM_KEY, *named_columns(branch_code="destination_branch")
    )
    supply = join_summary(
        supply,
        deliveries.agg(*named_columns(came_from="collect_set(source_branch)")),
        POSITION_KEY,
        "left",
    )
    model = build_planning_model(
        Extracts(supply, demand, lanes), run_date, ["source_came_from"]
    )
    rules = replace(
        GUARDED_RULES,
        eligible="array_contains(source_came_from, destination_branch) IS NOT TRUE",
    )
    return choose_moves(model, rules, _MOVE_OUTPUT_COLUMNS)


def consolidate_shipments(
    extracts: Extracts, run_date: date, least_units: float
) -> DataFrame:
    """Compute a guarded plan in which every route in use has a `shipment_qty` of at least `least_units`.

    Routes below the minimum are closed, and their supply and demand are reallocated to open routes. Routes
    are then reopened wherever the remaining capacity meets the minimum. In the final plan, no route in use
    can carry more, and no unused route can reach the minimum.
    """
    candidates = get_usable_candidates(
        build_planning_model(extracts, run_date), MOVE_QTY
    )
    moves = _reopen_routes(
        candidates.drop(MOVE_QTY),
        _close_low_volume_routes(candidates, least_units),
        least_units,
    )
    return join_summary(
        moves.groupBy(*MOVE_KEY).agg(*agg_each("sum", MOVE_QTY)),
        _aggregate_shipments(moves),
        ROUTE_KEY,
    ).select(*_MOVE_OUTPUT_COLUMNS, "shipment_qty")


def _aggregate_shipments(moves: DataFrame) -> DataFrame:
    return moves.groupBy(*ROUTE_KEY).agg(
        *named_columns(shipment_qty=f"sum({MOVE_QTY})")
    )


def _close_low_volume_routes(planned: DataFrame, least_units: float) -> DataFrame:
    """Iteratively close routes below `least_units`, since closing one can reduce another's volume.

    Closing a route can't affect items that don't use it, so each pass replans only the items that lost a route.
    """
    moves = materialize(planned.filter(f"{MOVE_QTY} > 0").select(*_MOVE_OUTPUT_COLUMNS))
    while True:
        open_routes = materialize(
            _aggregate_shipments(moves).filter(f"shipment_qty >= {least_units}")
        )
        affected_items = materialize(
            moves.join(open_routes, ROUTE_KEY, "anti").select(*ITEM_KEY).distinct()
        )
        if affected_items.isEmpty():
            return moves
        logger.info("planning the items of the routes that fell short again")
        replan_candidates = semi_join_null_safe(
            planned.drop(MOVE_QTY), affected_items, ITEM_KEY
        ).join(open_routes, ROUTE_KEY, "semi")
        replanned_moves = materialize(
            moves.join(affected_items, ITEM_KEY, "anti").unionByName(
                serve_candidates(replan_candidates).select(*_MOVE_OUTPUT_COLUMNS)
            )
        )
        delete_materialized(moves, open_routes, affected_items)
        moves = replanned_moves


def _reopen_routes(
    candidates: DataFrame, moves: DataFrame, least_units: float
) -> DataFrame:
    """Extend `moves` by allocating remaining capacity to routes that are in use or can reach `least_units`.

    The unused route with the highest potential volume is allocated first, so each pass opens at least that route.
    """
    move_batches = [moves]
    remaining = get_remaining_candidates(candidates, moves)
    while True:
        item_routes = remaining.dropDuplicates(MOVE_KEY).groupBy(*ITEM_KEY, *ROUTE_KEY)
        max_qty_expr = (
            "least(sum(lot_capacity), min(source_capacity), min(destination_capacity))"
        )
        used_routes = with_columns(
            union_all(move_batches).select(*ROUTE_KEY).distinct(), is_in_use="true"
        )
        routes = (
            _aggregate_shipments(
                item_routes.agg(*named_columns(**{MOVE_QTY: max_qty_expr}))
            )
            .join(used_routes, ROUTE_KEY, "left")
            .fillna(False)
        )
        eligible_routes = materialize(
            routes.filter(f"is_in_use OR shipment_qty >= {least_units}")
        )
        if eligible_routes.isEmpty():
            return union_all(move_batches)
        logger.info("offering the leftovers to the routes that they could fill")
        eligible_candidates = remaining.join(eligible_routes, ROUTE_KEY)
        proposed_moves = materialize(
            serve_candidates(eligible_candidates, _LARGEST_SHIPMENT_FIRST_RULES)
        )
        routes_meeting_minimum = (
            _aggregate_shipments(proposed_moves)
            .filter(f"shipment_qty >= {least_units - QTY_TOLERANCE}")
            .select(*ROUTE_KEY)
        )
        accepted_routes = routes_meeting_minimum.union(
            eligible_routes.filter("is_in_use").select(*ROUTE_KEY)
        )
        move_batches.append(
            materialize(
                join_summary(proposed_moves, accepted_routes, ROUTE_KEY, "semi").select(
                    *_MOVE_OUTPUT_COLUMNS
                )
            )
        )
        next_remaining = get_remaining_candidates(
            eligible_candidates.select(*remaining.columns), move_batches[-1]
        )
        delete_materialized(remaining, eligible_routes, proposed_moves)
        remaining = next_remaining


def plan_arriving_in_time(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXTRACT_DATE,
    margin_days: int = 30,
    untried_route_days: int = 7,
) -> DataFrame:
    """Plan only moves that arrive with enough shelf life, based on each route's median transit time."""
    transit_times = compute_median_transit_days(
        load(spark, data_dir, "transfer_orders"), run_date
    )
    return allocate_with_expiry_margin(
        load_extracts(spark, data_dir),
        transit_times,
        run_date,
        margin_days,
        untried_route_days,
    )


def plan_without_returns(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE, days: int = 182
) -> DataFrame:
    """Plan without sending an item back to a branch that it recently came from."""
    return allocate_without_returns(
        load_extracts(spark, data_dir),
        load(spark, data_dir, "transfer_orders"),
        run_date,
        days,
    )


def plan_minimum_shipment(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXTRACT_DATE,
    least_units: float = 50.0,
) -> DataFrame:
    """Plan with a minimum shipment quantity per route, summed across items, to justify the freight cost."""
    return consolidate_shipments(load_extracts(spark, data_dir), run_date, least_units)
