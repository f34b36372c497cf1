"""Planning with a per-branch outbound dock limit shared across all items.

Items are first allocated in parallel without dock limits. Each dock then accepts moves in descending
order of unit value, so limited capacity goes to the most valuable stock. Items whose moves were
reduced reallocate the shortfall to docks with spare capacity, after the moves already accepted. Every
pass except the last fills a dock, so the number of passes doesn't grow with the number of items.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.kernels.ledgers import RANK
from lotflow.operators.candidates import build_planning_model, prepare_lots
from lotflow.operators.groups import Groups
from lotflow.operators.joins import join_summary, semi_join_null_safe
from lotflow.operators.moves import filter_positive_moves
from lotflow.operators.remainders import (
    PRERANKED_RULES,
    make_precomputed_ledger,
    get_remaining_candidates,
    serve_candidates,
    get_usable_candidates,
)
from lotflow.operators.scans import scan, sum_before
from lotflow.schema import ITEM_KEY, MOVE_KEY, MOVE_QTY, POSITION_KEY
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize, delete_materialized
from lotflow.sources.tables import EXTRACT_DATE

_LEDGERS = [
    make_precomputed_ledger("dock", ["source_branch"]),
    *PRERANKED_RULES.ledgers,
]


def allocate_dock_capacity(
    extracts: Extracts, dock_limits: DataFrame, run_date: date
) -> DataFrame:
    """Compute a guarded plan within `dock_limits`, a table of `branch_code` and `dock_limit`.

    Unlisted branches have no limit. Each move includes its item's `unit_value`, its source branch's
    `dock_limit`, and `dock_left`, the capacity remaining after the move.
    """
    supply, demand, lanes = extracts.for_planning()
    lots = prepare_lots(supply)
    # Use the item's minimum unit cost so that one overpriced lot can't raise its priority.
    unit_values = (
        lots.filter("unit_cost_pmar_amount > 0")
        .groupBy(*ITEM_KEY)
        .agg(*named_columns(unit_value="min(unit_cost_pmar_amount)"))
    )
    branch_limits = dock_limits.groupBy("branch_code").agg(
        *named_columns(dock_limit="min(double(dock_limit))")
    )
    lots = join_summary(
        join_summary(lots, unit_values, ITEM_KEY, "left"),
        branch_limits,
        ["branch_code"],
        "left",
    )
    extra_columns = [
        "source_unit_value AS unit_value",
        "coalesce(source_dock_limit, double('inf')) AS dock_limit",
    ]
    model = build_planning_model(Extracts(lots, demand, lanes), run_date, extra_columns)
    materialized_candidates = get_usable_candidates(
        model, "unit_value", "dock_limit", MOVE_QTY
    )
    candidates = with_columns(
        materialized_candidates, dock_capacity="greatest(dock_limit, 0D)"
    )
    pass_results = []
    while not pass_results or not candidates.isEmpty():
        # The first pass reuses the allocation computed by `get_usable_candidates`.
        proposed_moves = (
            serve_candidates(candidates)
            if pass_results
            else filter_positive_moves(candidates)
        )
        pass_results.append(_apply_dock_limits(materialize(proposed_moves)))
        shortfall_candidates = semi_join_null_safe(
            candidates.drop(MOVE_QTY),
            pass_results[-1].filter(f"{MOVE_QTY} < asked_qty"),
            ITEM_KEY,
        )
        candidates = get_remaining_candidates(
            shortfall_candidates, pass_results[-1], _LEDGERS
        )
        delete_materialized(materialized_candidates)
        materialized_candidates = candidates
    grouped_moves = union_all(pass_results).filter(f"{MOVE_QTY} > 0").groupBy(*MOVE_KEY)
    return grouped_moves.agg(
        *agg_each("sum", MOVE_QTY),
        *agg_each("min", "unit_value", "dock_limit", "dock_left"),
    )


def _apply_dock_limits(proposed_moves: DataFrame) -> DataFrame:
    """Cap moves at remaining dock capacity in priority order, materialize them, and delete the materialized input."""
    dock_groups = Groups.of(proposed_moves, ["source_branch"])
    with_running_qty = scan(
        dock_groups, ["unit_value desc", *ITEM_KEY, RANK], ahead=sum_before(MOVE_QTY)
    ).rows()
    capped_qty_expr = f"least({MOVE_QTY}, room)"
    with_capacity = with_columns(
        with_running_qty, room="IF(dock_capacity > ahead, dock_capacity - ahead, 0D)"
    )
    capped_moves = materialize(
        with_columns(
            with_capacity,
            asked_qty=MOVE_QTY,
            dock_left=f"room - {capped_qty_expr}",
            **{MOVE_QTY: capped_qty_expr},
        )
    )
    delete_materialized(proposed_moves)
    return capped_moves


def derive_dock_limits(supply: DataFrame, share: float) -> DataFrame:
    """Derive dock limits so that one run ships at most `share` of a branch's movable units."""
    positions = prepare_lots(supply).dropna(subset=POSITION_KEY).groupBy(*POSITION_KEY)
    movable_units = positions.agg(
        *named_columns(
            units="least(sum(greatest(feasible_move_qty_row, 0D)), greatest(max(max_available_to_move), 0D))"
        )
    )
    return movable_units.groupBy("branch_code").agg(
        *named_columns(dock_limit=f"round(sum(units) * double({share}))")
    )


def plan_shared_dock_limits(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXTRACT_DATE,
    share: float = 0.5,
) -> DataFrame:
    """Plan transfers with each branch's shared dock capacity limited to `share` of its movable units."""
    extracts = load_extracts(spark, data_dir).for_planning()
    return allocate_dock_capacity(
        extracts, derive_dock_limits(extracts.supply, share), run_date
    )
