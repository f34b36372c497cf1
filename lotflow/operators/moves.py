"""Derive moves from the model table by greedy allocation in priority order, under three capacity constraints."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import zip_longest

from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns
from lotflow.functions.parsing import cast_columns
from lotflow.kernels.ledgers import RANK, Ledger, RowFilter, Rules
from lotflow.operators.allocation import allocate
from lotflow.operators.groups import Groups
from lotflow.operators.scans import with_group_row_number
from lotflow.schema import (
    DESTINATION_KEY,
    ITEM_KEY,
    LOT_KEY,
    MOVE_COLUMNS,
    MOVE_QTY,
    SOURCE_KEY,
    SOURCE_LOT_KEY,
)

# Candidates rank by most days remaining, then highest source score, then highest destination score.
PRIORITY_COLUMNS = [
    "days_to_dnsa",
    "source_candidate_score",
    "destination_candidate_score_adjusted",
]

# Numeric columns that determine the plan. Missing values are treated as 0.
PLANNING_NUMERIC_COLUMNS = [
    *PRIORITY_COLUMNS,
    "feasible_move_qty_row",
    "max_available_to_move",
    "max_available_to_receive",
]

# Sort keys after the priority columns are tie-breakers, which make the plan independent of input row order.
PRIORITY_ORDER = [
    *(f"{name} desc" for name in PRIORITY_COLUMNS),
    "source_branch",
    "lot_number",
    "inventory_location_code",
    "destination_branch",
    "unit_cost_pmar_amount",
    "destination_candidate_score",
    "feasible_move_qty_row",
    "max_available_to_move",
    "max_available_to_receive",
]

# A lot without a number or a location can't be picked, so its opening capacity is 0.
_PICKABLE_QTY = "IF(lot_number IS NULL OR inventory_location_code IS NULL, 0D, feasible_move_qty_row)"

LOT_LEDGER = Ledger("lot", SOURCE_LOT_KEY, "feasible_move_qty_row", _PICKABLE_QTY)
SOURCE_LEDGER = Ledger(
    "source", SOURCE_KEY, "max_available_to_move", "max_available_to_move"
)
DESTINATION_LEDGER = Ledger(
    "destination",
    DESTINATION_KEY,
    "max_available_to_receive",
    "max_available_to_receive",
)

# Uses capacities as stated. Allocating against a negative capacity increases the other two, creating phantom stock.
STANDARD_RULES = Rules([LOT_LEDGER, SOURCE_LEDGER, DESTINATION_LEDGER], PRIORITY_ORDER)

# Clamps negative capacities to 0, so that every move can actually be shipped.
GUARDED_RULES = replace(
    STANDARD_RULES,
    ledgers=[
        replace(ledger, opening=f"greatest({ledger.opening}, 0D)")
        for ledger in STANDARD_RULES.ledgers
    ],
)

# Identifies a ledger of any type. The lot number and location are null for source and destination ledgers.
LEDGER_KEY = ["ledger", *LOT_KEY]


def coerce_numeric(
    model: DataFrame, columns: Sequence[str] = tuple(PLANNING_NUMERIC_COLUMNS)
) -> DataFrame:
    """Cast `columns` to double, replacing null, NaN and unparseable strings with 0."""
    numeric = cast_columns(model, dict.fromkeys(columns, "double"))
    return with_columns(numeric, **{name: f"coalesce({name}, 0D)" for name in columns})


def zero_fill_item_groups(model: DataFrame | Groups) -> Groups:
    """Group a model table by item and fill missing values in its numeric planning columns with 0."""
    return (model if isinstance(model, Groups) else Groups.of(model, ITEM_KEY)).map(
        coerce_numeric
    )


def rank_candidates(model: DataFrame | Groups) -> DataFrame:
    """Add `priority_rank`, which numbers each item's candidates in allocation order."""
    return with_group_row_number(
        zero_fill_item_groups(model), PRIORITY_ORDER, RANK
    ).rows()


def allocate_candidates(
    model: DataFrame | Groups,
    rules: Rules = STANDARD_RULES,
    columns: Sequence[str] = tuple(MOVE_COLUMNS),
    row_filter: RowFilter | None = None,
) -> DataFrame:
    """Return every candidate, selected or not, with its allocated quantity. See `allocate` for `columns` and `row_filter` (its `keep`)."""
    return allocate(zero_fill_item_groups(model), rules, columns, keep=row_filter)


def filter_positive_moves(allocated: DataFrame) -> DataFrame:
    """Return the candidates with a positive allocated quantity."""
    return allocated.filter(f"{MOVE_QTY} > 0")


def choose_moves(
    model: DataFrame | Groups,
    rules: Rules = STANDARD_RULES,
    columns: Sequence[str] = tuple(MOVE_COLUMNS),
) -> DataFrame:
    """Return the planned moves. Equivalent to `filter_positive_moves(allocate_candidates(model))`, but filters earlier."""
    return allocate(zero_fill_item_groups(model), rules, columns, moves_only=True)


def explode_by_ledger(
    candidates: DataFrame,
    passthrough_columns: Sequence[str],
    **expr_builders: Callable[[Ledger], str],
) -> DataFrame:
    """Explode each candidate into three rows, one per ledger, keyed by `LEDGER_KEY`.

    `expr_builders` maps each output column to a function that returns its SQL expression for a ledger type.
    """
    ledger_structs = []
    for ledger in STANDARD_RULES.ledgers:
        fields = {"ledger": f"'{ledger.name}'"} | dict(
            zip_longest(LOT_KEY, ledger.keys, fillvalue="string(NULL)")
        )
        fields |= {
            name: build_expr(ledger) for name, build_expr in expr_builders.items()
        }
        ledger_structs.append(
            "struct("
            + ", ".join(f"{sql} AS {name}" for name, sql in fields.items())
            + ")"
        )
    return candidates.selectExpr(
        f"inline(array({', '.join(ledger_structs)}))", *passthrough_columns
    )
