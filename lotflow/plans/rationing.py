"""Fair-share allocation of scarce items, which the greedy plan would send only to the top-ranked destinations."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import agg_each, named_columns
from lotflow.kernels.ledgers import RANK
from lotflow.kernels.shares import share_items
from lotflow.operators.candidates import build_planning_model
from lotflow.operators.groups import map_groups
from lotflow.operators.joins import join_summary
from lotflow.operators.remainders import (
    PRERANKED_RULES,
    make_precomputed_ledger,
    serve_candidates,
    get_usable_candidates,
)
from lotflow.schema import ITEM_KEY, MOVE_KEY, MOVE_QTY, ROUTE_KEY
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize, delete_materialized
from lotflow.sources.tables import EXTRACT_DATE

_ROUTE_RULES = replace(
    PRERANKED_RULES,
    ledgers=[
        PRERANKED_RULES.ledgers[0],
        make_precomputed_ledger("route", [*ITEM_KEY, *ROUTE_KEY]),
    ],
)


def ration_scarce_items(extracts: Extracts, run_date: date) -> DataFrame:
    """Allocate each destination its fair share (`ration`) of each item, within the guarded capacities.

    Shares are equal, with remainder units going one each to the top-ranked destinations. A branch gets less
    only if its demand is lower or the other branches have no more supply; every unit that can move is allocated.
    Shares are assigned to routes, and each route is then allocated lots in rank order. An item's moves
    are unchanged if the guarded plan already distributes it this way.
    """
    candidates = get_usable_candidates(
        build_planning_model(extracts, run_date), MOVE_QTY
    )
    capacity_columns = (ledger.stated for ledger in PRERANKED_RULES.ledgers)
    distinct_candidates = candidates.groupBy(*MOVE_KEY).agg(
        *agg_each("min", RANK, *capacity_columns), *agg_each("sum", MOVE_QTY)
    )
    routes = distinct_candidates.groupBy(*ITEM_KEY, *ROUTE_KEY).agg(
        *agg_each("min", RANK),
        *named_columns(
            stock="least(sum(lot_capacity), min(source_capacity))",
            need="min(destination_capacity)",
            greedy_qty=f"sum({MOVE_QTY})",
        ),
    )
    schema = routes.selectExpr(
        *ITEM_KEY, *ROUTE_KEY, "need AS route_capacity", "need AS ration"
    ).schema
    shares = map_groups(routes, ITEM_KEY, share_items, schema, [RANK])
    # Allocation reads its input up to four times, so materialize to avoid recomputing the join.
    candidates_with_shares = materialize(
        join_summary(candidates.drop(MOVE_QTY), shares, [*ITEM_KEY, *ROUTE_KEY])
    )
    delete_materialized(candidates)
    return serve_candidates(candidates_with_shares, _ROUTE_RULES).select(
        *MOVE_KEY, MOVE_QTY, "ration"
    )


def plan_fair_share(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Plan with each scarce item shared equally among the branches that need it."""
    return ration_scarce_items(load_extracts(spark, data_dir), run_date)
