"""Resolve a single opening capacity for each ledger."""

from pyspark.sql import DataFrame

from lotflow.functions.columns import named_columns
from lotflow.kernels.ledgers import RANK, Ledger


def resolve_capacities(
    ranked: DataFrame, ledger: Ledger, rank: str = RANK
) -> DataFrame:
    """Return one row per ledger key, with its `capacity` and the count of `distinct_values` stated for it.

    A capacity is repeated on every row and never summed. Conflicts resolve to the value whose first
    occurrence has the highest `rank`: 5, 7, 5 gives 7. Both steps partially aggregate before the shuffle.
    """
    distinct_capacities = ranked.groupBy(*ledger.keys, ledger.stated).agg(
        *named_columns(first_seen=f"min({rank})", capacity=f"min({ledger.opening})")
    )
    return distinct_capacities.groupBy(*ledger.keys).agg(
        *named_columns(
            capacity="max_by(capacity, first_seen)", distinct_values="count(*)"
        )
    )
