"""Plan valuation reports: intercompany billing, top moves for sign-off and ABC classification."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns
from lotflow.functions.parsing import is_finite
from lotflow.operators.scans import with_running_aggregates, sum_before
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import ITEM_KEY, MOVE_KEY, MOVE_QTY, POSITION_KEY, ROUTE_KEY
from lotflow.sources.extracts import load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE

_UNIT_COST_COLUMN = "unit_cost_pmar_amount"
_MOVE_VALUE_EXPR = f"{MOVE_QTY} * {_UNIT_COST_COLUMN}"


def compute_company_totals(
    moves: DataFrame, supply: DataFrame, demand: DataFrame
) -> DataFrame:
    """Aggregate moves by company pair, with subtotals per sending and receiving company and a grand total."""
    flows = moves.groupBy(*ITEM_KEY, *ROUTE_KEY).agg(
        *named_columns(
            moves="count(*)", qty=f"sum({MOVE_QTY})", value=f"sum({_MOVE_VALUE_EXPR})"
        )
    )
    for side, positions in (("source", supply), ("destination", demand)):
        companies = positions.groupBy(*POSITION_KEY).agg(
            *named_columns(company="min(company_code)")
        )
        join_keys = [*ITEM_KEY, f"{side}_branch"]
        flows = flows.join(
            companies.toDF(*join_keys, f"{side}_company"), join_keys, "left"
        )
    totals = flows.cube("source_company", "destination_company").agg(
        *named_columns(
            total_level="array('pair', 'source', 'destination', 'all')[grouping_id()]",
            move_count="sum(moves)",
            item_count="count(DISTINCT sku_number, sku_source)",
            moved_qty="sum(qty)",
            moved_value="coalesce(sum(value), 0)",
        )
    )
    return totals.selectExpr("total_level", "* EXCEPT (total_level)")


def get_top_moves_by_value(moves: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each sender's `top_n` moves by value, with their share of the value of all its priced moves.

    Spark limits each task to `top_n` rows per sender before the shuffle, so sender skew is not a concern.
    """
    priced_moves = materialize(
        moves.filter(f"{_UNIT_COST_COLUMN} > 0").selectExpr(
            *MOVE_KEY, MOVE_QTY, f"{_MOVE_VALUE_EXPR} AS move_value"
        )
    )
    rank_expr = f"row_number() OVER (PARTITION BY source_branch ORDER BY move_value DESC, {', '.join(MOVE_KEY)})"
    top_moves = with_columns(priced_moves, value_rank=rank_expr).filter(
        f"value_rank <= {top_n}"
    )
    totals = priced_moves.groupBy("source_branch").agg(
        *named_columns(branch_value="sum(move_value)")
    )
    return top_moves.join(totals, "source_branch").selectExpr(
        *MOVE_KEY,
        MOVE_QTY,
        "value_rank",
        "move_value",
        "try_divide(move_value, branch_value) AS branch_value_share",
    )


def assign_abc_classes(
    moves: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank items by moved value and assign ABC classes, with `a_share` and `b_share` as cumulative cutoffs."""
    priced_moves = moves.filter(
        f"{_UNIT_COST_COLUMN} > 0 AND {is_finite(_UNIT_COST_COLUMN)}"
    )
    item_totals = priced_moves.groupBy(*ITEM_KEY).agg(
        *named_columns(moved_value=f"round(sum({_MOVE_VALUE_EXPR}), 6)")
    )
    ranked = with_running_aggregates(
        item_totals,
        ["moved_value desc", *ITEM_KEY],
        items_before=sum_before("1"),
        value_before=sum_before("moved_value"),
    )
    return ranked.withColumn(
        "total_value", ranked.selectExpr("sum(moved_value)").scalar()
    ).selectExpr(
        *ITEM_KEY,
        "moved_value",
        "items_before + 1 AS value_rank",
        "coalesce(try_divide(value_before, total_value), 0) AS share_before",
        f"IF(share_before < {a_share}, 'A', IF(share_before < {b_share}, 'B', 'C')) AS value_class",
    )


def intercompany_totals(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Total the guarded plan's stock value by sending and receiving company, for intercompany billing."""
    extracts = load_extracts(spark, data_dir)
    return compute_company_totals(
        compute_guarded_moves(extracts, run_date, _UNIT_COST_COLUMN),
        extracts.supply,
        extracts.demand,
    )


def top_moves_per_branch(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """List each sender's ten most valuable moves for a manager's sign-off."""
    return get_top_moves_by_value(
        compute_guarded_moves(
            load_extracts(spark, data_dir), run_date, _UNIT_COST_COLUMN
        )
    )


def moved_value_classes(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Classify items as A, B or C by planned value, to prioritize high-value items for review."""
    return assign_abc_classes(
        compute_guarded_moves(
            load_extracts(spark, data_dir), run_date, _UNIT_COST_COLUMN
        )
    )
