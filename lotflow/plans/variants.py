"""Plan variants for alternative business rules. Each is the guarded plan with one rule changed."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns
from lotflow.functions.parsing import is_positive
from lotflow.kernels.ledgers import Ledger
from lotflow.operators.candidates import (
    build_planning_model,
    prepare_lots,
    prepare_needs,
)
from lotflow.operators.groups import Groups
from lotflow.operators.joins import join_summary
from lotflow.operators.moves import (
    GUARDED_RULES,
    LOT_LEDGER,
    STANDARD_RULES,
    choose_moves,
)
from lotflow.schema import ITEM_KEY, LOT_KEY, MOVE_KEY, MOVE_QTY, POSITION_KEY
from lotflow.session import run_concurrently
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE, load

ACTIVE_LANES_ONLY_RULES = replace(GUARDED_RULES, eligible="active_lane_flag = 1")

_MOVE_OUTPUT_COLUMNS = [*MOVE_KEY, MOVE_QTY]


def allocate_earliest_expiry_first(model: Groups) -> DataFrame:
    """Allocate lots in expiry order, with undated lots last. Expired lots are excluded."""
    rules = replace(
        GUARDED_RULES,
        eligible="days_to_dnsa >= 0",
        precedence="coalesce(days_left, double('inf'))",
    )
    model_with_expiry = model.map(lambda df: with_columns(df, days_left="days_to_dnsa"))
    return choose_moves(
        model_with_expiry, rules, [*_MOVE_OUTPUT_COLUMNS, "days_left"]
    ).withColumnRenamed("days_left", "days_to_dnsa")


def build_lane_candidates(extracts: Extracts, run_date: date) -> Groups:
    """Build the candidates on active lanes, plus any others that can determine a capacity.

    A lot row's capacities come from its top-ranked candidate. That candidate either uses an active lane
    or targets the highest-scoring destination at another branch, which is one of the item's top two.
    Any row gives a destination's capacity, unless its demand rows conflict. The resolved capacities
    therefore match those of the full candidate set.
    """
    supply, demand, lanes = extracts.for_planning()
    score_expr = "coalesce(candidate_score, 0D)"
    capacity_expr = "coalesce(max_available_to_receive, 0D)"
    destinations = (
        prepare_needs(demand).dropna(subset=POSITION_KEY).groupBy(*POSITION_KEY)
    )
    destinations = destinations.agg(
        *named_columns(
            score=f"max({score_expr})",
            varies=f"min({capacity_expr}) < max({capacity_expr})",
        )
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(ITEM_KEY)} ORDER BY score DESC, branch_code)"
    required_destinations = destinations.selectExpr(
        *POSITION_KEY, f"varies OR {rank_expr} <= 2 AS settles"
    ).filter("settles")
    flagged_extracts = Extracts(
        supply, join_summary(demand, required_destinations, POSITION_KEY, "left"), lanes
    )
    model = build_planning_model(
        flagged_extracts, run_date, ["destination_settles"], plain=extracts
    )
    return model.map(
        lambda df: df.filter("active_lane_flag = 1 OR destination_settles")
    )


def allocate_whole_packs(model: Groups, pack_size: int) -> DataFrame:
    """Compute the guarded plan with each move rounded down to a multiple of `pack_size`.

    Whole-pack moves never consume a ledger's remainder, so only the opening balances need rounding.
    """
    if pack_size <= 0:
        raise ValueError("pack_size must be above 0")
    ledgers = [
        replace(
            ledger,
            opening=f"{ledger.opening} - nanvl({ledger.opening} % {pack_size}, 0D)",
        )
        for ledger in GUARDED_RULES.ledgers
    ]
    return choose_moves(
        model, replace(GUARDED_RULES, ledgers=ledgers), _MOVE_OUTPUT_COLUMNS
    )


def allocate_net_of_reserved(
    extracts: Extracts, outbound: DataFrame, inbound: DataFrame, run_date: date
) -> DataFrame:
    """Allocate with source and destination capacities reduced by reserved quantities, floored at 0.

    `outbound` and `inbound` give the `reserved` units per position. An optional `held` column caps the capacity
    before the subtraction. Both are joined to the extracts, which are much smaller than the candidate set.
    """
    supply, demand, lanes = extracts.for_planning()
    outbound, inbound = (
        df if "held" in df.columns else with_columns(df, held="double(NULL)")
        for df in (outbound, inbound)
    )
    supply, demand = run_concurrently(
        supply.sparkSession,
        lambda: join_summary(supply, outbound, POSITION_KEY, "left"),
        lambda: join_summary(demand, inbound, POSITION_KEY, "left"),
    )
    extra_columns = [
        "source_reserved",
        "source_held",
        "destination_reserved",
        "destination_held",
    ]
    model = build_planning_model(
        Extracts(supply, demand, lanes), run_date, extra_columns, plain=extracts
    )

    def subtract_reserved(ledger: Ledger) -> Ledger:
        capacity = f"least({ledger.stated}, {ledger.name}_held)"
        reserved = f"coalesce({ledger.name}_reserved, 0D)"
        return replace(
            ledger, opening=f"IF({capacity} > {reserved}, {capacity} - {reserved}, 0D)"
        )

    lot, source, destination = GUARDED_RULES.ledgers
    return choose_moves(
        model,
        replace(
            GUARDED_RULES,
            ledgers=[lot, subtract_reserved(source), subtract_reserved(destination)],
        ),
        _MOVE_OUTPUT_COLUMNS,
    )


def allocate_net_of_open_orders(
    extracts: Extracts, orders: DataFrame, run_date: date
) -> DataFrame:
    """Allocate after reserving capacity for accepted, undelivered orders.

    An open order reserves capacity at its destination, and stock at its source until it has shipped.
    """
    open_orders = orders.filter(
        f"decision = 'accepted' AND delivered_at IS NULL AND {is_positive('ordered_qty')}"
    )

    def sum_reserved(df: DataFrame, branch_column: str) -> DataFrame:
        return df.groupBy(*ITEM_KEY, *named_columns(branch_code=branch_column)).agg(
            *named_columns(reserved="sum(ordered_qty)")
        )

    outbound = sum_reserved(open_orders.filter("shipped_at IS NULL"), "source_branch")
    return allocate_net_of_reserved(
        extracts, outbound, sum_reserved(open_orders, "destination_branch"), run_date
    )


def allocate_net_of_own_demand(extracts: Extracts, run_date: date) -> DataFrame:
    """Net each branch's demand against its own surplus, then allocate the remainder.

    Surplus is the total lot quantity, capped at the outbound limit; conflicting rows for a lot use the minimum.
    The smaller of surplus and demand is subtracted from both, so a branch never both sends and receives an item.
    """
    supply, demand, _ = extracts.for_planning()
    lots = prepare_lots(supply).groupBy(*LOT_KEY)
    lots = lots.agg(
        *named_columns(
            units=f"greatest(min({LOT_LEDGER.opening}), 0D)",
            most="max(max_available_to_move)",
        )
    )
    surplus = lots.groupBy(*POSITION_KEY).agg(
        *named_columns(held="least(sum(units), coalesce(max(most), 0D))")
    )
    position_demand = (
        prepare_needs(demand)
        .groupBy(*POSITION_KEY)
        .agg(*named_columns(wanted="max(max_available_to_receive)"))
    )
    surplus_with_demand = surplus.join(position_demand, POSITION_KEY).filter(
        "wanted > 0"
    )
    reservations = materialize(
        surplus_with_demand.selectExpr(
            *POSITION_KEY, "held", "greatest(least(held, wanted), 0D) AS reserved"
        )
    )
    return allocate_net_of_reserved(
        extracts, reservations, reservations.drop("held"), run_date
    )


def summarize_sampled_plan(
    extracts: Extracts, run_date: date, share: float, seed: int = 0
) -> DataFrame:
    """Run the full plan on a random `share` of the items and aggregate moves per sampled item.

    Sampling uses only a seeded hash of the item key, so it is deterministic and is applied before any join.
    """
    sample_predicate = (
        f"xxhash64({seed}, sku_number, sku_source) / pow(2, 64) + 0.5 < {share}"
    )
    sample = extracts._replace(
        supply=extracts.supply.filter(sample_predicate),
        demand=extracts.demand.filter(sample_predicate),
    )
    moves = choose_moves(
        build_planning_model(sample, run_date), STANDARD_RULES, [*ITEM_KEY, MOVE_QTY]
    )
    totals = moves.groupBy(*ITEM_KEY).agg(
        *named_columns(move_count="count(*)", moved_qty=f"sum({MOVE_QTY})")
    )
    items = with_columns(
        extracts.supply.selectExpr(*ITEM_KEY).dropna().distinct(),
        sampled=sample_predicate,
    )
    return with_columns(
        items.join(totals, ITEM_KEY, "left"),
        move_count="IF(sampled, coalesce(move_count, 0), NULL)",
        moved_qty="IF(sampled, coalesce(moved_qty, 0), NULL)",
    )


def plan_earliest_date_first(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Plan in first-expired, first-out (FEFO) order so that less stock expires."""
    return allocate_earliest_expiry_first(
        build_planning_model(load_extracts(spark, data_dir), run_date)
    )


def plan_active_lanes_only(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Plan moves on active lanes only. Any stock this frees is available to lower-priority candidates."""
    return choose_moves(
        build_lane_candidates(load_extracts(spark, data_dir), run_date),
        ACTIVE_LANES_ONLY_RULES,
        _MOVE_OUTPUT_COLUMNS,
    )


def plan_minimum_move(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXTRACT_DATE,
    minimum: float = 5.0,
) -> DataFrame:
    """Plan without moves below `minimum` units, which aren't worth picking. Their units remain available."""
    model = build_planning_model(load_extracts(spark, data_dir), run_date)
    return choose_moves(
        model, replace(GUARDED_RULES, minimum=minimum), _MOVE_OUTPUT_COLUMNS
    )


def plan_whole_packs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXTRACT_DATE,
    pack_size: int = 1,
) -> DataFrame:
    """Plan moves in multiples of `pack_size`, or whole units by default."""
    return allocate_whole_packs(
        build_planning_model(load_extracts(spark, data_dir), run_date), pack_size
    )


def plan_net_of_open_orders(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Plan net of open transfer orders so that demand is not filled twice."""
    return allocate_net_of_open_orders(
        load_extracts(spark, data_dir),
        load(spark, data_dir, "transfer_orders"),
        run_date,
    )


def plan_net_of_own_need(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Plan so that no branch both sends and receives an item, avoiding cross-shipment freight costs."""
    return allocate_net_of_own_demand(load_extracts(spark, data_dir), run_date)


def plan_item_sample(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXTRACT_DATE,
    share: float = 0.1,
) -> DataFrame:
    """Run a low-cost trial plan on a reproducible random sample of items."""
    return summarize_sampled_plan(load_extracts(spark, data_dir), run_date, share)
