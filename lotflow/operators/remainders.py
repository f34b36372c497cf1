"""Multi-pass allocation over candidates that track their remaining lot, source and destination capacity."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns
from lotflow.kernels.ledgers import RANK, Ledger, Rules
from lotflow.operators.allocation import allocate
from lotflow.operators.groups import Groups
from lotflow.operators.moves import GUARDED_RULES, allocate_candidates
from lotflow.schema import ITEM_KEY, MOVE_KEY, MOVE_QTY, QTY_TOLERANCE
from lotflow.session import run_concurrently
from lotflow.sources.scratch import materialize, materialize_with_cleanup


def make_precomputed_ledger(name: str, keys: Sequence[str]) -> Ledger:
    """Create a ledger that reads its balance from each row's `<name>_capacity` column."""
    return Ledger(name, keys, f"{name}_capacity", f"{name}_capacity")


# Reproduces the guarded allocation on the output of `get_usable_candidates`.
PRERANKED_RULES = Rules(
    [
        make_precomputed_ledger(ledger.name, ledger.keys)
        for ledger in GUARDED_RULES.ledgers
    ],
    [RANK],
)

_CAPACITY_COLUMNS = [ledger.stated for ledger in PRERANKED_RULES.ledgers]


def get_usable_candidates(model: Groups, *extra_columns: str) -> DataFrame:
    """Materialize candidates whose guarded capacities are all positive, with their rank, capacities and `extra_columns`."""
    ranked = allocate_candidates(
        model, GUARDED_RULES, [*MOVE_KEY, RANK, *_CAPACITY_COLUMNS, *extra_columns]
    )
    return materialize(ranked.filter(f"least({', '.join(_CAPACITY_COLUMNS)}) > 0"))


def serve_candidates(
    candidates: DataFrame, rules: Rules = PRERANKED_RULES
) -> DataFrame:
    """Allocate pre-ranked candidates in parallel by item, and return the moves with all input columns."""
    return allocate(
        Groups.of(candidates, ITEM_KEY),
        rules,
        [*candidates.columns, MOVE_QTY],
        moves_only=True,
    )


def get_remaining_candidates(
    candidates: DataFrame,
    moves: DataFrame,
    ledgers: Sequence[Ledger] = PRERANKED_RULES.ledgers,
) -> DataFrame:
    """Deduct the materialized `moves` from each ledger, and materialize the candidates that still have capacity."""

    def deduct_allocated_qty() -> DataFrame:
        totals = (
            moves.groupBy(*ledger.keys).agg(*named_columns(drawn=f"sum({MOVE_QTY})"))
            for ledger in ledgers
        )
        # Materialize each ledger's totals separately so Spark can tell which are small enough to broadcast.
        df = candidates
        ledger_totals = run_concurrently(
            moves.sparkSession,
            *(partial(materialize, totals_df) for totals_df in totals),
        )
        for ledger, allocated in zip(ledgers, ledger_totals):
            remaining_expr = f"nanvl({ledger.stated} - coalesce(drawn, 0), 0)"
            df = with_columns(
                df.join(allocated, list(ledger.keys), "left"),
                **{ledger.stated: remaining_expr},
            ).drop("drawn")
            df = df.filter(f"{ledger.stated} > {QTY_TOLERANCE}")
        return df

    return materialize_with_cleanup(candidates.sparkSession, deduct_allocated_qty)
