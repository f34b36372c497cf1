"""Impute or recompute scores and limits that are missing or unreliable in the extracts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.models.linear import LinearSpec, finite_or, signed_log
from lotflow.operators.candidates import prepare_lots, prepare_needs
from lotflow.operators.joins import join_summary
from lotflow.plans.standard import compute_guarded_moves
from lotflow.reports.plan_effects import LOT_WARNINGS
from lotflow.reports.usage import WEEKS_PER_YEAR, compute_trailing_usage
from lotflow.schema import (
    DEMAND_COLUMNS,
    LOT_KEY,
    POSITION_KEY,
    SUPPLY_NUMERIC_STRING_COLUMNS,
)
from lotflow.session import run_concurrently
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE, load

# Weeks of usage that a source branch reserves for itself.
PROTECTED_WEEKS = 13

# Minimum active weeks or months in the trailing year for a destination's usage of an item to count as regular.
REGULAR_WEEKS = 20
REGULAR_MONTHS = 9


def _build_demand_features() -> dict[str, str]:
    features = {}
    for name, dtype in DEMAND_COLUMNS.items():
        if name in (*POSITION_KEY, "candidate_score"):
            continue
        features[name] = {
            "string": name,
            "int": finite_or(name, 0.5),
            "double": signed_log(name),
        }[dtype]
    return features


DESTINATION_SCORE_SPEC = LinearSpec(
    _build_demand_features(),
    label="candidate_score",
    is_binary=False,
    untrained=0.0,
    ridge=0.1,
)


def impute_scores(demand: DataFrame, num_folds: int = 3) -> DataFrame:
    """Add `predicted_score` to every demand row, and `filled_score`, which falls back to it for null scores.

    SKUs are hashed into folds, and each fold is scored by a model trained on the other folds. This
    prevents label leakage within a SKU, so the error on labelled rows is an out-of-sample estimate.
    """
    needs = with_columns(
        prepare_needs(demand), fold=f"pmod(xxhash64(sku_number), {num_folds})"
    )
    examples = DESTINATION_SCORE_SPEC.examples(needs, "fold")

    def predict_fold(fold: int) -> DataFrame:
        model = DESTINATION_SCORE_SPEC.fit(examples.filter(f"fold <> {fold}"))
        return DESTINATION_SCORE_SPEC.predict(
            model, needs.filter(f"fold = {fold}"), "predicted_score"
        )

    predictions = union_all(
        run_concurrently(
            demand.sparkSession,
            *(partial(predict_fold, fold) for fold in range(num_folds)),
        )
    )
    return with_columns(
        predictions, filled_score="coalesce(candidate_score, predicted_score)"
    ).drop("fold")


def _with_usage(positions: DataFrame, usage: DataFrame) -> DataFrame:
    """Join usage metrics to each position. Missing or negative usage (net returns) becomes 0."""
    usage_exprs = {
        name: f"greatest({name}, 0)"
        for name in ("weekly_usage", "active_weeks", "active_months")
    }
    return with_columns(positions.join(usage, POSITION_KEY, "left"), **usage_exprs)


def _required_stock_expr(weeks: int | str) -> str:
    """Return SQL for the greater of the safety stock, if trusted, and `weeks` of usage rounded up to whole units."""
    return f"greatest(IF(safety_stock_quality_flag = 1, safety_stock, 0D), ceil({weeks} * weekly_usage))"


def _signal_count_expr(*signals: str) -> str:
    return (
        "double(" + " + ".join(f"int(({signal}) IS TRUE)" for signal in signals) + ")"
    )


def derive_supply(supply: DataFrame, usage: DataFrame) -> DataFrame:
    """Return one row per lot, with a score and send limit derived from stock and `compute_trailing_usage`.

    A branch reserves the greater of its trusted safety stock and `PROTECTED_WEEKS` of usage, and
    may send the rest. A lot's score is the count of its warning flags and surplus signals.
    Conflicting rows resolve to the conservative value, which releases less stock.
    """
    policy_columns = [
        "safety_stock",
        "safety_stock_quality_flag",
        "reserve_years_window",
    ]
    lots = materialize(
        prepare_lots(supply)
        .dropna(subset=POSITION_KEY)
        .groupBy(*LOT_KEY)
        .agg(
            *agg_each("min", *SUPPLY_NUMERIC_STRING_COLUMNS),
            *agg_each("max", *policy_columns, *LOT_WARNINGS),
            *named_columns(
                stated_score="max(candidate_score)",
                stated_limit="max(max_available_to_move)",
            ),
        )
    )
    positions = lots.groupBy(*POSITION_KEY).agg(
        *named_columns(
            available_qty="coalesce(sum(net_available_after_unallocated_so), 0)"
        ),
        *agg_each("max", *policy_columns),
    )
    protected_stock = with_columns(
        _with_usage(positions, usage),
        protected_qty=_required_stock_expr(PROTECTED_WEEKS),
    )
    return with_columns(
        join_summary(lots.drop(*policy_columns), protected_stock, POSITION_KEY),
        max_available_to_move="greatest(available_qty - protected_qty, 0D)",
        candidate_score=_signal_count_expr(
            *(f"{warning} = 1" for warning in LOT_WARNINGS),
            "safety_stock_quality_flag = 1",
            "available_qty > safety_stock",
            f"available_qty > {WEEKS_PER_YEAR} * weekly_usage",
            f"available_qty > reserve_years_window * {WEEKS_PER_YEAR} * weekly_usage",
        ),
    )


def derive_demand(demand: DataFrame, usage: DataFrame) -> DataFrame:
    """Return one row per position, with a score and receive limit derived from stock and `compute_trailing_usage`.

    Target stock is the greater of the trusted safety stock and the target weeks of usage. The receive
    limit is the shortfall after available stock and open orders. The score is the count of demand signals.
    """
    stock_columns = [
        "available_quantity",
        "open_order_quantity",
        "safety_stock",
        "weeks_of_usage_target",
    ]
    positions = (
        prepare_needs(demand)
        .dropna(subset=POSITION_KEY)
        .groupBy(*POSITION_KEY)
        .agg(
            *agg_each("max", *stock_columns, "safety_stock_quality_flag", "spoke_flag"),
            *named_columns(
                stated_score="max(candidate_score)",
                stated_limit="max(max_available_to_receive)",
            ),
        )
        .fillna(0, stock_columns)
    )
    stock_targets = with_columns(
        _with_usage(positions, usage),
        available_qty="available_quantity",
        target_qty=_required_stock_expr("weeks_of_usage_target"),
    )
    return with_columns(
        stock_targets,
        max_available_to_receive="greatest(target_qty - available_qty - open_order_quantity, 0D)",
        candidate_score=_signal_count_expr(
            "spoke_flag = 1",
            "safety_stock_quality_flag = 1",
            "available_qty < safety_stock",
            f"active_weeks >= {REGULAR_WEEKS}",
            f"active_months >= {REGULAR_MONTHS}",
        ),
    )


def derive_extracts(
    extracts: Extracts, transactions: DataFrame, run_date: date
) -> Extracts:
    """Return extracts ready for planning, with the stated scores and limits replaced by derived values."""
    usage = materialize(compute_trailing_usage(transactions, run_date))
    return extracts._replace(
        supply=derive_supply(extracts.supply, usage),
        demand=derive_demand(extracts.demand, usage),
    )


def impute_destination_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing destination scores from the other demand attributes instead of defaulting to 0."""
    return impute_scores(load(spark, data_dir, "branch_demand")).selectExpr(
        *POSITION_KEY,
        "candidate_score",
        "candidate_score IS NULL AS score_missing",
        "predicted_score",
        "filled_score",
    )


def derive_scores_and_capacities(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Recompute the score and limit of every lot and demand position, and return them alongside the stated values."""
    derived = derive_extracts(
        load_extracts(spark, data_dir),
        load(spark, data_dir, "usage_transactions"),
        run_date,
    )
    common_columns = [
        "weekly_usage",
        "available_qty",
        "candidate_score",
        "stated_score",
        "stated_limit",
    ]
    return union_all(
        [
            derived.supply.selectExpr(
                "'supply' AS side",
                *LOT_KEY,
                *common_columns,
                "protected_qty",
                "max_available_to_move",
            ),
            derived.demand.selectExpr(
                "'demand' AS side",
                *POSITION_KEY,
                *common_columns,
                "target_qty",
                "max_available_to_receive",
            ),
        ]
    )


def plan_from_derived_limits(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Build the guarded plan using scores and limits derived from stock and usage."""
    derived = derive_extracts(
        load_extracts(spark, data_dir),
        load(spark, data_dir, "usage_transactions"),
        run_date,
    )
    supply, demand, lanes = derived.for_planning()
    materialized = run_concurrently(
        spark, lambda: materialize(supply), lambda: materialize(demand)
    )
    return compute_guarded_moves(Extracts(*materialized, lanes), run_date)
