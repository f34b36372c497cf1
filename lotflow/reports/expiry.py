"""Report whether a plan reduces expiry risk or only shifts it between branches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.functions.parsing import is_finite
from lotflow.operators.candidates import prepare_lots, prepare_needs
from lotflow.operators.groups import Groups
from lotflow.operators.joins import join_summary
from lotflow.operators.scans import scan, sum_before
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import ITEM_KEY, LOT_KEY, MOVE_QTY, POSITION_KEY
from lotflow.sources.extracts import load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE


def compute_expiry_risk(
    moves: DataFrame, supply: DataFrame, demand: DataFrame
) -> DataFrame:
    """Compute the quantity projected to expire per position, before and after the moves.

    Assumes a branch consumes stock at its weekly usage rate, earliest expiry first. The quantity at
    risk is the maximum excess of cumulative expiring stock over cumulative usage on any day.
    Positions with no risk either before or after the moves are excluded.
    """
    lots = prepare_lots(supply).dropna(subset=POSITION_KEY)
    prepared_demand = prepare_needs(demand)
    dated_lots = lots.groupBy(*LOT_KEY).agg(
        *named_columns(
            days="min(days_to_dnsa)",
            held="greatest(max(net_available_after_unallocated_so), 0D)",
        )
    )
    dated_lots = dated_lots.filter(f"{is_finite('days')} AND {is_finite('held')}")
    dated_moves = moves.withColumnRenamed("source_branch", "branch_code").join(
        dated_lots, LOT_KEY
    )
    stock_deltas_expr = f"stack(2, branch_code, -{MOVE_QTY}, destination_branch, {MOVE_QTY}) AS (branch_code, moved)"
    stock_by_expiry = materialize(
        union_all(
            [
                dated_lots.selectExpr(*POSITION_KEY, "days", "held"),
                dated_moves.selectExpr(*ITEM_KEY, "days", stock_deltas_expr),
            ]
        )
        .fillna(0, ["held", "moved"])
        .groupBy(*POSITION_KEY, "days")
        .agg(
            *named_columns(before="sum(held)", after="greatest(sum(held + moved), 0D)")
        )
    )
    running_totals = scan(
        Groups.of(stock_by_expiry, POSITION_KEY),
        ["days"],
        sooner_before=sum_before("before"),
        sooner_after=sum_before("after"),
    )
    usage_rates = union_all(
        df.selectExpr(*POSITION_KEY, "weekly_usage") for df in (lots, prepared_demand)
    ).groupBy(*POSITION_KEY)
    projected = join_summary(
        running_totals.rows(),
        usage_rates.agg(*named_columns(weekly_usage="greatest(max(weekly_usage), 0D)")),
        POSITION_KEY,
    )
    usage_expr = "IF(days > 0, weekly_usage * days / 7, 0D)"
    risk_exprs = {
        f"at_risk_{scenario}": f"greatest(max(sooner_{scenario} + {scenario} - {usage_expr}), 0D)"
        for scenario in ("before", "after")
    }
    positions = projected.groupBy(*POSITION_KEY, "weekly_usage").agg(
        *named_columns(**risk_exprs)
    )
    return with_columns(positions, saved_qty="at_risk_before - at_risk_after").filter(
        "at_risk_before + at_risk_after > 0"
    )


def expiry_risk_change(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report where the guarded plan reduces or increases expiry risk."""
    extracts = load_extracts(spark, data_dir)
    return compute_expiry_risk(
        compute_guarded_moves(extracts, run_date), extracts.supply, extracts.demand
    )
