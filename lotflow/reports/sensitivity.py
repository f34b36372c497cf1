"""Plan sensitivity analysis: binding send limits and the effect of tie-breaking."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import agg_each, named_columns, union_all
from lotflow.kernels.ledgers import RANK, Rules
from lotflow.operators.allocation import allocate
from lotflow.operators.candidates import build_planning_model
from lotflow.operators.groups import Groups
from lotflow.operators.moves import GUARDED_RULES, PRIORITY_COLUMNS, allocate_candidates
from lotflow.schema import (
    ITEM_KEY,
    MOVE_KEY,
    MOVE_QTY,
    QTY_TOLERANCE,
    SOURCE_KEY,
    SOURCE_LOT_KEY,
)
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE


def find_send_limited_stock(extracts: Extracts, run_date: date) -> DataFrame:
    """Return senders that reach their limit in the guarded plan while holding stock that other branches need.

    `held_back_qty` is the extra quantity a sender could ship if only its limit were lifted and all other
    moves stayed unchanged. It is not additive, as senders of one item may count the same unmet demand.

    Lot capacity is itself capped by the send limit, so spare stock is derived from the lot's unsold
    quantity: the minimum across its rows, floored at the lot capacity used by the plan.
    """
    model = build_planning_model(
        extracts, run_date, ["source_net_available_after_unallocated_so AS unsold"]
    )
    balance_columns = [
        "source_capacity",
        "source_spare",
        "lot_capacity",
        "lot_spare",
        "destination_spare",
        "unsold",
    ]
    allocated = allocate_candidates(model, GUARDED_RULES, [*MOVE_KEY, *balance_columns])
    at_limit = allocated.filter(
        f"source_capacity > 0 AND source_spare <= {QTY_TOLERANCE}"
    )
    lots_and_receivers = at_limit.groupingSets(
        [SOURCE_LOT_KEY, [*SOURCE_KEY, "destination_branch"]], *MOVE_KEY
    )
    by_sender = lots_and_receivers.agg(*agg_each("min", *balance_columns)).groupBy(
        *SOURCE_KEY
    )
    spare_qty_expr = "lot_spare + IF(unsold > lot_capacity, unsold - lot_capacity, 0D)"
    is_pickable = "lot_number IS NOT NULL AND inventory_location_code IS NOT NULL"
    return by_sender.agg(
        *named_columns(
            send_limit="max(source_capacity)",
            spare_stock_qty=f"sum({spare_qty_expr}) FILTER (WHERE {is_pickable})",
            open_need_qty="sum(destination_spare) FILTER (WHERE destination_branch IS NOT NULL)",
            held_back_qty="least(spare_stock_qty, open_need_qty)",
        )
    ).filter(f"held_back_qty > {QTY_TOLERANCE}")


def compute_tie_break_sensitivity(model: Groups) -> DataFrame:
    """Measure how much of the guarded plan depends on tie-breaking, for each item with moves.

    Each item is reallocated from the same capacities with the tie-break order reversed.
    `reversed_qty` is that plan's total, and `firm_qty` is the quantity that both plans send
    from the same lot to the same branch.
    """
    capacity_columns = [f"{ledger.name}_capacity" for ledger in GUARDED_RULES.ledgers]
    planned = materialize(
        allocate_candidates(
            model,
            GUARDED_RULES,
            [*MOVE_KEY, *PRIORITY_COLUMNS, RANK, *capacity_columns, MOVE_QTY],
        )
    )
    eligible_candidates = planned.filter(
        f"least({', '.join(capacity_columns)}) > 0"
    ).drop(MOVE_QTY)
    reversed_rules = Rules(
        ledgers=[
            replace(ledger, stated=name, opening=name)
            for ledger, name in zip(GUARDED_RULES.ledgers, capacity_columns)
        ],
        order=[f"{name} desc" for name in (*PRIORITY_COLUMNS, RANK)],
    )
    reversed_plan = allocate(
        Groups.of(eligible_candidates, ITEM_KEY),
        reversed_rules,
        [*MOVE_KEY, MOVE_QTY],
        moves_only=True,
    )
    combined_plans = union_all(
        [
            planned.filter(f"{MOVE_QTY} > 0").selectExpr(
                *MOVE_KEY, f"{MOVE_QTY} AS planned", "0D AS reversed"
            ),
            reversed_plan.selectExpr(
                *MOVE_KEY, "0D AS planned", f"{MOVE_QTY} AS reversed"
            ),
        ]
    )
    moves = combined_plans.groupBy(*MOVE_KEY).agg(
        *agg_each("sum", "planned", "reversed")
    )
    return moves.groupBy(*ITEM_KEY).agg(
        *named_columns(
            planned_qty="sum(planned)",
            reversed_qty="sum(reversed)",
            firm_qty="sum(least(planned, reversed))",
            tied_share="1 - firm_qty / planned_qty",
        )
    )


def binding_send_limits(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Find the send limits that leave demand unmet, to decide which ones to review."""
    return find_send_limited_stock(load_extracts(spark, data_dir), run_date)


def tie_break_exposure(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report which items have moves decided by key sort order rather than by days remaining and scores."""
    return compute_tie_break_sensitivity(
        build_planning_model(load_extracts(spark, data_dir), run_date)
    )
