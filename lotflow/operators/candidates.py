"""Build and score transfer candidates by joining each lot to the other branches that list its item."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotflow.functions.columns import with_columns
from lotflow.functions.parsing import cast_columns
from lotflow.operators.fan_out import SideAggregate, fan_out_join, max_pairs_per_key
from lotflow.operators.groups import Groups
from lotflow.operators.lanes import active_pairs, active_periods
from lotflow.schema import (
    DEMAND_COLUMNS,
    ITEM_KEY,
    LANE_KEY,
    MODEL_COLUMNS,
    PLANNING_TYPES,
    SUPPLY_COLUMNS,
)
from lotflow.session import run_concurrently
from lotflow.sources.extracts import Extracts
from lotflow.sources.scratch import materialize

# Maps model column names to candidate column names, where they differ.
_MODEL_COLUMN_MAPPING = {
    "source_branch": "source_branch_code",
    "lot_number": "source_lot_number",
    "inventory_location_code": "source_inventory_location_code",
    "unit_cost_pmar_amount": "source_unit_cost_pmar_amount",
    "destination_branch": "destination_branch_code",
    "days_to_dnsa": "source_days_to_dnsa",
    "feasible_move_qty_row": "source_feasible_move_qty_row",
    "max_available_to_move": "source_max_available_to_move",
    "max_available_to_receive": "destination_max_available_to_receive",
}

_DIFFERENT_BRANCH_CONDITION = "source_branch_code <> destination_branch_code"


@dataclass(frozen=True)
class CandidateOptions:
    """Options for building candidates.

    Attributes:
        run_date: The date on which a lane must be active.
        lane_bonus: The amount added to the destination score when a lane is active.
        one_lane_per_pair: Deduplicate lanes, so that overlapping periods don't duplicate a candidate.
        strict: Fail on an unparseable lane date or unit cost, instead of casting it to null.
    """

    run_date: date = field(default_factory=date.today)
    lane_bonus: float = 1.0
    one_lane_per_pair: bool = False
    strict: bool = False


def with_feasible_quantity(supply: DataFrame) -> DataFrame:
    """Add each lot's movable quantity: its unsold units, capped at the branch limit. Null inputs are ignored."""
    return with_columns(
        supply,
        feasible_move_qty_row="least(net_available_after_unallocated_so, max_available_to_move)",
    )


def prepare_lots(supply: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the numeric planning columns and add the feasible quantity. NaN becomes null; other data is preserved."""
    if strict:
        supply = cast_columns(supply, {"unit_cost_pmar_amount": "double"}, strict=True)
    return with_feasible_quantity(cast_columns(supply, PLANNING_TYPES))


def prepare_needs(demand: DataFrame) -> DataFrame:
    """Cast the numeric planning columns. NaN becomes null; other data is preserved."""
    return cast_columns(demand, PLANNING_TYPES)


def pair_candidates(
    lots: DataFrame,
    demand: DataFrame,
    expansion_factor: int = 1,
    **join_options: object,
) -> Groups:
    """Join each lot to the demand for its item at other branches. Null items and branches never match.

    Columns outside the item key are prefixed with `source_` or `destination_`. The remaining
    arguments are passed to `fan_out_join`.
    """
    pairs = fan_out_join(
        _prefix_columns(lots, "source_"),
        _prefix_columns(demand, "destination_"),
        ITEM_KEY,
        expansion_factor,
        **join_options,
    )
    return pairs.map(lambda df: df.filter(_DIFFERENT_BRANCH_CONDITION))


def pair_by_sku_number(
    lots: DataFrame,
    demand: DataFrame,
    expansion_factor: int = 1,
    **join_options: object,
) -> Groups:
    """Like `pair_candidates`, but grouped by SKU number only, so that a side aggregate applies across SKU sources."""
    prefixed_demand = _prefix_columns(demand, "destination_").withColumnRenamed(
        "sku_source", "needed_source"
    )
    pairs = fan_out_join(
        _prefix_columns(lots, "source_"),
        prefixed_demand,
        ["sku_number"],
        expansion_factor,
        **join_options,
    )
    # Spark would treat an equality predicate as an extra join key, and shuffle and sort the lots again.
    same_item = "sku_source >= needed_source AND sku_source <= needed_source"
    return pairs.map(
        lambda df: df.filter(f"{same_item} AND {_DIFFERENT_BRANCH_CONDITION}").drop(
            "needed_source"
        )
    )


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(
        *(name if name in ITEM_KEY else prefix + name for name in df.columns)
    )


def attach_lanes(pairs: DataFrame, lanes: DataFrame) -> DataFrame:
    """Left-join lanes on each pair's source and destination branch. Unmatched pairs get null lane columns.

    `lanes` should be materialized so that Spark knows its size. Spark then broadcasts it if it is small,
    and otherwise shuffles the pairs and splits skewed routes across tasks; see `join_summary`.
    """
    return pairs.join(
        lanes,
        expr(
            "source_branch_code = from_branch AND destination_branch_code = to_branch"
        ),
        "left",
    )


def with_lane_flag(pairs: DataFrame) -> DataFrame:
    """Add `active_lane_flag`: 1 where `attach_lanes` found a lane, else 0."""
    return with_columns(pairs, active_lane_flag="int(from_branch IS NOT NULL)")


def with_adjusted_score(pairs: DataFrame, lane_bonus: float | str = 1.0) -> DataFrame:
    """Add the lane bonus, a number or a column name, to the destination score. A null score stays null."""
    score_expr = (
        f"destination_candidate_score + double({lane_bonus}) * active_lane_flag"
    )
    return with_columns(pairs, destination_candidate_score_adjusted=score_expr)


def build_candidates(
    extracts: Extracts, options: CandidateOptions | None = None
) -> Groups:
    """Build scored candidates from the three extracts, grouped by item. Call `.rows()` for a single DataFrame."""
    return make_candidate_builder(
        extracts.lanes, options or CandidateOptions(), extracts
    )(extracts.supply, extracts.demand)


def make_candidate_builder(
    lanes: DataFrame, options: CandidateOptions, full_extracts: Extracts | None = None
) -> Callable[..., Groups]:
    """Prepare the lanes once, and return a function that builds scored candidates from supply and demand.

    If its inputs are always subsets of `full_extracts`, item sizes are also computed once, concurrently.
    The function also accepts `SideAggregate`s for the lots, using candidate column names. Their keys need not
    include the SKU source, because the candidates are then grouped by SKU number.
    """
    selected_lanes = (active_pairs if options.one_lane_per_pair else active_periods)(
        lanes, options.run_date, options.strict
    )
    active_lanes, max_periods, max_pairs = run_concurrently(
        lanes.sparkSession,
        lambda: materialize(selected_lanes),
        lambda: selected_lanes.groupBy(*LANE_KEY)
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()[0],
        lambda: (
            max_pairs_per_key(full_extracts.supply, full_extracts.demand, ITEM_KEY)
            if full_extracts
            else math.inf
        ),
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return with_adjusted_score(
            with_lane_flag(attach_lanes(pairs, active_lanes)), options.lane_bonus
        )

    def build(
        supply: DataFrame, demand: DataFrame, *side_aggs: SideAggregate
    ) -> Groups:
        lots = prepare_lots(supply, options.strict)
        prepared_demand = prepare_needs(demand)
        if side_aggs:
            return pair_by_sku_number(
                lots, prepared_demand, max_periods, notes=side_aggs
            ).map(score_pairs)
        return pair_candidates(
            lots, prepared_demand, max_periods, at_most=max_pairs
        ).map(score_pairs)

    return build


def build_planning_model(
    extracts: Extracts,
    run_date: date,
    extra: Sequence[str] = (),
    num_scenarios: int = 1,
    plain: Extracts | None = None,
) -> Groups:
    """Build the model table, grouped by item, for jobs that need moves or capacities but no ranks or row counts.

    An exact duplicate of a candidate is never allocated any units, so duplicates caused by overlapping
    lane periods or repeated input rows are dropped.

    Args:
        extra: SQL expressions for additional columns, over the prefixed candidate columns.
        num_scenarios: The number of times the caller will replicate each candidate.
        plain: The extracts before any enrichment joins. Computing item sizes from them avoids running those joins twice.
    """
    supply, demand, lanes = extracts.for_planning()
    options = {
        "copies_matter": False,
        "sized_by": plain and (plain.supply, plain.demand),
    }
    pairs, active_lanes = run_concurrently(
        supply.sparkSession,
        lambda: pair_candidates(
            prepare_lots(supply), prepare_needs(demand), num_scenarios, **options
        ),
        lambda: materialize(active_pairs(lanes, run_date)),
    )
    return pairs.map(
        lambda df: model_table(
            with_adjusted_score(with_lane_flag(attach_lanes(df, active_lanes))), *extra
        )
    )


def model_table(candidates: DataFrame, *extra: str) -> DataFrame:
    """Select any `extra` expressions, followed by the candidate columns that allocation reads."""
    return candidates.selectExpr(
        *extra,
        *(
            f"{_MODEL_COLUMN_MAPPING.get(name, name)} AS {name}"
            for name in MODEL_COLUMNS
        ),
    )


def build_model(extracts: Extracts, options: CandidateOptions | None = None) -> Groups:
    """Build the full model table from the three extracts, grouped by item, reading only the required columns."""
    return build_candidates(extracts.for_planning(), options).map(model_table)


def build_analysis_table(
    candidates: DataFrame,
    supply_columns: Iterable[str] = (*SUPPLY_COLUMNS, "feasible_move_qty_row"),
    demand_columns: Iterable[str] = tuple(DEMAND_COLUMNS),
    match_sku_source: bool = False,
) -> DataFrame:
    """Build the wide candidate table for planners, with all source and destination attributes.

    Items are identified by SKU number only, unless `match_sku_source` adds `source_sku_source`.
    """
    return candidates.selectExpr(
        *(
            f"{name} AS source_{name}"
            for name in (ITEM_KEY if match_sku_source else ["sku_number"])
        ),
        *(f"source_{name}" for name in supply_columns if name not in ITEM_KEY),
        *(f"destination_{name}" for name in demand_columns if name not in ITEM_KEY),
        "active_lane_flag",
        "destination_candidate_score_adjusted",
    )
