"""Compute the highest-scoring flows between an item's branches, for items of any size.

A unit's score is its lot score plus its route score, and all lots at a source branch can use the same
routes. Lots with equal scores are therefore interchangeable, and Spark aggregates them into *tiers*.
The solver receives a graph of branches rather than individual lots.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.kernels import networks
from lotflow.operators.groups import Groups, map_groups
from lotflow.schema import ROUTE_KEY
from lotflow.sources.scratch import materialize

_SLICES_PER_BAND = 256

# Each tier requires a path search in the solver, which costs about as much as allocating 100 candidates.
_TIER_WEIGHT = 100


def solve_optimal_flows(
    tiers: DataFrame, routes: DataFrame, keys: Sequence[str], all_alike: bool = False
) -> DataFrame:
    """Return the `flow_qty` per route that maximizes the total score of each `keys` group.

    `tiers` has `source_branch`, `score`, `units` and `source_capacity`. `routes` has both branches,
    `score` and `destination_capacity`. Routes with zero flow are omitted. `all_alike` assumes one tier
    per source branch and the same positive score for every unit, which skips most path searches.
    """
    groups = Groups.of(tiers, keys, _TIER_WEIGHT)
    solve_small_groups = partial(_solve_groups, routes, keys, all_alike=all_alike)
    return groups.map(solve_small_groups, partial(_solve_in_bands, routes, keys)).rows()


def _solve_groups(
    routes: DataFrame, keys: Sequence[str], tiers: DataFrame, all_alike: bool = False
) -> DataFrame:
    network = union_all(
        [
            routes.selectExpr(
                *keys, *ROUTE_KEY, "score", "destination_capacity AS branch_limit"
            ),
            tiers.selectExpr(
                *keys,
                "source_branch",
                "score",
                "units",
                "source_capacity AS branch_limit",
            ),
        ]
    )
    schema = network.selectExpr(*keys, *ROUTE_KEY, "units AS flow_qty").schema
    kernel = partial(networks.best_flows, keys, all_alike=all_alike)
    return map_groups(network, keys, kernel, schema, ["score desc", *ROUTE_KEY])


def _solve_in_bands(
    routes: DataFrame, keys: Sequence[str], tiers: DataFrame
) -> DataFrame:
    """Solve items with too many distinct lot scores for their tiers to fit in one task.

    Adjacent tiers are merged into bands with their weighted mean score. A source ships its highest-scoring
    stock first, so only bands at the boundary of its shipped quantity can change the result. Those are
    subdivided until each has a single score; the problem is concave, so that solution is optimal.
    """
    source_keys = [*keys, "source_branch"]
    routes = materialize(
        routes.join(tiers.selectExpr(*keys).distinct(), list(keys), "semi")
    )
    tiers = with_columns(tiers, band="''")
    while True:
        bands = materialize(
            tiers.groupBy(*source_keys, "band").agg(
                *named_columns(
                    score="least(max(score), greatest(min(score), sum(score * units) / sum(units)))",
                    units="sum(units)",
                    source_capacity="max(source_capacity)",
                    lowest="min(score)",
                    highest="max(score)",
                )
            )
        )
        flows = materialize(_solve_groups(routes, keys, bands))
        bands_to_split = _find_mixed_boundary_bands(bands, flows, source_keys)
        if bands_to_split.isEmpty():
            return flows
        bucket_expr = (
            f"coalesce(width_bucket(score, lowest, highest, {_SLICES_PER_BAND}), 0)"
        )
        endpoint_offset = "int(score = highest) - int(score = lowest)"
        refined_tiers = with_columns(
            tiers.join(bands_to_split, [*source_keys, "band"], "left"),
            band=f"IF(lowest IS NULL, band, concat(band, '/', {bucket_expr} + {endpoint_offset}))",
        )
        tiers = materialize(refined_tiers.drop("lowest", "highest"))


def _find_mixed_boundary_bands(
    bands: DataFrame, flows: DataFrame, source_keys: list[str]
) -> DataFrame:
    shipped_totals = flows.groupBy(*source_keys).agg(
        *named_columns(shipped="sum(flow_qty)")
    )
    preceding_window = f"PARTITION BY {', '.join(source_keys)} ORDER BY highest DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    band_offsets = with_columns(
        bands, ahead=f"coalesce(sum(units) OVER ({preceding_window}), 0D)"
    ).join(shipped_totals, source_keys, "left")
    is_boundary = "coalesce(shipped, 0D) BETWEEN ahead * (1 - 1e-9) AND (ahead + units) * (1 + 1e-9)"
    return band_offsets.filter(f"lowest < highest AND {is_boundary}").selectExpr(
        *source_keys, "band", "lowest", "highest"
    )
