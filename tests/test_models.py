"""Tests for the ML jobs: accuracy on held-out data and absence of data leakage."""

import math
from datetime import UTC, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest

from lotflow.functions.calendar import utc_midnight
from lotflow.functions.columns import with_columns
from lotflow.models import orders as order_models
from lotflow.models.linear import load_latest_model
from lotflow.models.orders import (
    PAYOFF_SPEC,
    TRAINING_CUTOFF,
    learned_priority_plan,
    order_acceptance_model,
    compute_order_outcomes,
    predict_acceptance,
    predict_transit,
    transit_time_model,
)
from lotflow.models.scores import (
    derive_scores_and_capacities,
    impute_destination_scores,
    impute_scores,
    plan_from_derived_limits,
)
from lotflow.models.usage import (
    FORECAST_CUTOFF,
    forecast_usage,
    item_segments,
    usage_forecast,
)
from lotflow.schema import ITEM_KEY, MOVE_QTY, POSITION_KEY
from lotflow.sources.extracts import load_extracts
from lotflow.sources.tables import load
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import RUN_DATE, RUN_START, lot, need, write_tables, table


@pytest.fixture(scope="module")
def orders(medium_dir):
    orders_pdf = pd.read_parquet(f"{medium_dir}/transfer_orders.parquet")
    return orders_pdf.assign(
        hours=(orders_pdf.delivered_at - orders_pdf.shipped_at) / pd.Timedelta(hours=1)
    )


def test_acceptance_model_meets_auc_and_calibration_thresholds(
    spark, medium_dir, orders
):
    scored = order_acceptance_model(spark, medium_dir).toPandas().merge(orders)
    assert sorted(scored.order_id) == sorted(
        orders[orders.run_date >= TRAINING_CUTOFF].order_id
    )
    accepted = scored[scored.decision == "accepted"].accept_probability.to_numpy()
    rejected = scored[scored.decision == "rejected"].accept_probability.to_numpy()
    assert (accepted[:, None] > rejected).mean() >= 0.70
    assert (
        abs(
            np.append(accepted, rejected).mean()
            - len(accepted) / (len(accepted) + len(rejected))
        )
        <= 0.15
    )


def test_transit_model_beats_median_baseline(spark, medium_dir, orders):
    cutoff = pd.Timestamp(TRAINING_CUTOFF, tz="UTC")
    scored = transit_time_model(spark, medium_dir).toPandas().merge(orders)
    assert sorted(scored.order_id) == sorted(
        orders[orders.shipped_at >= cutoff].order_id
    )
    labeled = scored[scored.hours > 0]
    median = orders[(orders.hours > 0) & (orders.delivered_at < cutoff)].hours.median()
    assert (labeled.hours - labeled.predicted_hours).abs().mean() <= 0.75 * (
        labeled.hours - median
    ).abs().mean()


@pytest.mark.parametrize(
    ("predict", "is_scored"),
    [
        (predict_acceptance, f"run_date >= DATE '{TRAINING_CUTOFF}'"),
        (predict_transit, f"shipped_at >= {utc_midnight(TRAINING_CUTOFF)}"),
    ],
    ids=["acceptance", "transit"],
)
def test_order_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, predict, is_scored
):
    original = load(spark, awkward_dir, "transfer_orders")
    lanes = load(spark, awkward_dir, "supply_lanes")
    outcomes = {
        "decision": "'rejected'",
        "delivered_at": "TIMESTAMP '2025-01-01 00:00:00Z'",
        "delivered_qty": "1D",
    }
    altered = with_columns(
        original,
        **{
            name: f"IF({is_scored}, {value}, {name})"
            for name, value in outcomes.items()
        },
    )
    before, after = (
        predict(df, lanes, TRAINING_CUTOFF, f"{tmp_path}/{n}")
        for n, df in enumerate([original, altered])
    )
    assert_same_rows(before, after)
    assert all(0 < row[1] < math.inf for row in before.collect())


def test_forecast_beats_naive_baseline(spark, medium_dir):
    items = usage_forecast(spark, medium_dir).toPandas()
    assert (items.forecast_qty >= 0).all()
    naive_error = (items.recent_qty - items.actual_qty).abs().sum()
    assert (items.forecast_qty - items.actual_qty).abs().sum() <= 0.95 * naive_error
    assert items.forecast_qty.sum() == pytest.approx(items.actual_qty.sum(), rel=0.3)


def test_two_year_old_transaction_affects_forecast(spark):
    def make_transaction(sku, days_ago):
        used_at = datetime.combine(
            FORECAST_CUTOFF - timedelta(days=days_ago), time(), UTC
        )
        return {
            "txn_id": sku * 1000 + days_ago,
            "used_at": used_at,
            "sku_number": sku,
            "sku_source": "X",
            "quantity": 9.0,
        }

    forecast_df = forecast_usage(
        table(
            spark,
            "usage_transactions",
            [make_transaction(1, 5), make_transaction(2, 5), make_transaction(2, 730)],
        ),
        FORECAST_CUTOFF,
    )
    forecasts = {row.sku_number: row.forecast_qty for row in forecast_df.collect()}
    assert forecasts[2] > forecasts[1] > 0


def test_retraining_in_same_directory_uses_new_regions(spark, awkward_dir, tmp_path):
    orders = load(spark, awkward_dir, "transfer_orders")
    lanes = load(spark, awkward_dir, "supply_lanes")
    regions = orders.selectExpr(
        "source_branch AS branch_code", "source_branch AS region"
    )
    first, second = (
        predict_transit(orders, lanes, TRAINING_CUTOFF, str(tmp_path), lookup)
        for lookup in (None, regions)
    )
    assert sorted(first.collect()) != sorted(second.collect())
    assert len(list(tmp_path.glob("version-*"))) == 2


def test_forecast_sums_correct_windows_and_ignores_future_data(
    spark, awkward_dir, awkward_sql
):
    transactions = load(spark, awkward_dir, "usage_transactions")
    forecast = forecast_usage(transactions, FORECAST_CUTOFF)
    history_only = forecast_usage(
        transactions.where(f"used_at < {utc_midnight(FORECAST_CUTOFF)}"),
        FORECAST_CUTOFF,
    )
    assert_same_rows(forecast.drop("actual_qty"), history_only.drop("actual_qty"))
    totals_query = f"""
        SELECT sku_number, sku_source, sum(if(age BETWEEN -28 AND -1, quantity, 0)) AS recent_qty,
               sum(if(age BETWEEN 0 AND 27, quantity, 0)) AS actual_qty
        FROM (SELECT DISTINCT *, make_timestamp(epoch_us(used_at))::DATE - DATE '{FORECAST_CUTOFF}' AS age
              FROM usage_transactions)
        WHERE quantity > 0 AND isfinite(quantity) AND sku_number IS NOT NULL AND sku_source IS NOT NULL
        GROUP BY ALL HAVING min(age) < 0"""
    assert_same_rows(forecast.drop("forecast_qty"), awkward_sql.query(totals_query))


def test_imputed_scores_beat_mean_baseline(spark, medium_dir):
    imputed = impute_destination_scores(spark, medium_dir).toPandas()
    scored = imputed[~imputed.score_missing]
    assert (
        len(imputed) == load(spark, medium_dir, "branch_demand").count()
        and np.isfinite(imputed.predicted_score).all()
    )
    assert imputed.filled_score.equals(
        imputed.candidate_score.fillna(imputed.predicted_score)
    )
    baseline_mae = (scored.candidate_score - scored.candidate_score.mean()).abs().mean()
    assert (
        scored.candidate_score - scored.predicted_score
    ).abs().mean() <= 0.4 * baseline_mae


@pytest.mark.parametrize("sku", ["1", "NULL"])
def test_imputation_does_not_leak_scores_from_same_sku(spark, awkward_dir, sku):
    demand = load(spark, awkward_dir, "branch_demand")
    altered = with_columns(
        demand, candidate_score=f"IF(sku_number <=> {sku}, 1000D, candidate_score)"
    )
    before, after = (
        impute_scores(df).where(f"sku_number <=> {sku}") for df in (demand, altered)
    )
    assert_same_rows(
        before.select(*POSITION_KEY, "predicted_score"),
        after.select(*POSITION_KEY, "predicted_score"),
    )


def test_segments_are_deterministic_with_low_within_cluster_variance(
    spark, medium_dir, medium_sql
):
    segments = item_segments(spark, medium_dir)
    assert_same_rows(segments, item_segments(spark, medium_dir))
    features_query = """
        SELECT sku_number, sku_source, count(*) AS txn_count, avg(quantity) AS mean_qty,
               count(DISTINCT branch_code) AS branch_count
        FROM counted_transactions WHERE quantity > 0 GROUP BY ALL"""
    assert_same_rows(
        segments.drop("segment"),
        medium_sql.query(features_query, "counted_transactions"),
    )
    items = segments.toPandas()
    log_features = np.log(items.drop(columns=[*ITEM_KEY, "segment"]))
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = standardized - standardized.groupby(items.segment).transform("mean")
    assert set(items.segment) <= set(range(6))
    assert (residuals**2).to_numpy().sum() <= 0.33 * (standardized**2).to_numpy().sum()


def make_usage_row(txn_id, branch, weeks_ago, quantity):
    used_at = RUN_START - timedelta(weeks=weeks_ago)
    return need(branch) | {
        "txn_id": txn_id,
        "used_at": used_at,
        "received_at": used_at,
        "quantity": quantity,
    }


@pytest.mark.parametrize(
    "job",
    [
        order_acceptance_model,
        transit_time_model,
        impute_destination_scores,
        item_segments,
    ],
)
def test_models_return_finite_output_without_training_data(spark, tmp_path, job):
    order = need("B") | {
        "order_id": 1,
        "source_branch": "A",
        "destination_branch": "B",
        "ordered_qty": 1.0,
    }
    data_dir = write_tables(
        tmp_path,
        transfer_orders=[
            order | {"run_date": RUN_START.date(), "shipped_at": RUN_START}
        ],
        branch_demand=[need("B", score=None)],
        usage_transactions=[make_usage_row(1, "B", 1, 2.0)],
    )
    (row,) = job(spark, data_dir).collect()
    assert math.isfinite(row[-1])


def test_scores_and_limits_derive_from_stock_and_usage_not_stated_values(
    spark, tmp_path
):
    valid_safety_stock = {"safety_stock": 10.0, "safety_stock_quality_flag": 1}
    stock = {
        "available_quantity": 3.0,
        "open_order_quantity": 2.0,
        "weeks_of_usage_target": 6.0,
    }
    data_dir = write_tables(
        tmp_path,
        supply_lots=[lot("A", units=40, limit=0.0, **valid_safety_stock)] * 2
        + [lot(None)],
        branch_demand=[need("B", -1.0, **valid_safety_stock, **stock), need("C", 99.0)],
        usage_transactions=[
            make_usage_row(0, "A", 3, 104.0),
            *(make_usage_row(week, "B", week, 4.0) for week in range(1, 53)),
        ]
        * 2,
    )
    rows = {
        row.branch_code: row
        for row in derive_scores_and_capacities(spark, data_dir).collect()
    }
    assert (
        rows["A"].protected_qty,
        rows["A"].max_available_to_move,
        rows["A"].candidate_score,
    ) == (26, 14, 2)
    assert (
        rows["B"].target_qty,
        rows["B"].max_available_to_receive,
        rows["B"].candidate_score,
    ) == (24, 19, 4)
    assert (rows["C"].max_available_to_receive, rows["C"].stated_limit, len(rows)) == (
        0,
        99,
        3,
    )
    moves = plan_from_derived_limits(spark, data_dir).collect()
    assert [(move.destination_branch, move[MOVE_QTY]) for move in moves] == [("B", 14)]


def test_learned_plan_prefers_destination_that_used_past_transfers(spark, tmp_path):
    def make_order(order_id):
        proposed_at = RUN_START - timedelta(weeks=20 + order_id // 2)
        route = {
            "source_branch": "A",
            "destination_branch": ["hoards", "uses"][order_id % 2],
            "ordered_qty": 5.0,
        }
        outcome = {
            "run_date": proposed_at.date(),
            "decision": "accepted",
            "delivered_at": proposed_at,
        }
        return need(None, order_id=order_id) | route | outcome

    data_dir = write_tables(
        tmp_path,
        supply_lots=[lot("A")],
        branch_demand=[need("hoards", 8.0, score=9.0), need("uses", 8.0, score=0.0)],
        transfer_orders=map(make_order, range(40)),
        usage_transactions=[
            make_usage_row(week, "uses", week, 3.0) for week in range(1, 60)
        ],
    )
    moves = learned_priority_plan(spark, data_dir).collect()
    assert {move.destination_branch: move[MOVE_QTY] for move in moves} == {
        "uses": 8,
        "hoards": 2,
    }


def test_payoff_model_auc_beats_fixed_score_on_held_out_orders(spark, medium_dir):
    history = (
        load(spark, medium_dir, name)
        for name in ("transfer_orders", "supply_lanes", "usage_transactions")
    )
    outcomes = with_columns(
        compute_order_outcomes(*history, RUN_DATE), paid_off=PAYOFF_SPEC.label
    ).where("paid_off IS NOT NULL")
    model = PAYOFF_SPEC.fit(
        PAYOFF_SPEC.examples(outcomes.where("year(run_date) < 2025"))
    )
    held_out = PAYOFF_SPEC.predict(
        model, outcomes.where("year(run_date) = 2025"), "learned"
    )
    scores = (
        held_out.select("paid_off", "learned", "destination_candidate_score")
        .fillna(0)
        .toPandas()
    )
    mean_rank = scores.rank(pct=True).groupby(scores.paid_off).mean()
    auc = mean_rank.loc[True] - mean_rank.loc[False] + 0.5
    assert auc.learned > max(0.7, auc.destination_candidate_score)


def test_learned_plan_respects_capacities(spark, awkward_dir, awkward_sql):
    moves = learned_priority_plan(spark, awkward_dir).collect()
    assert moves and all(0 <= move.payoff_probability <= 1 for move in moves)
    brute_force.assert_within_capacities(
        brute_force.get_quantities_by_move(moves), awkward_sql.guarded_candidates()
    )


def test_candidate_scoring_matches_model_predictions_without_udf(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        order_models, "choose_moves", lambda candidates, *_: candidates.rows()
    )
    history = (
        load(spark, awkward_dir, name)
        for name in ("transfer_orders", "usage_transactions")
    )
    scored = order_models.plan_by_payoff(
        load_extracts(spark, awkward_dir), *history, RUN_DATE, str(tmp_path)
    )
    scored.explain()
    assert "UDF" not in capsys.readouterr().out.partition("Join")[0]
    predictions = PAYOFF_SPEC.predict(
        load_latest_model(spark, str(tmp_path)), scored, "by_vectors"
    ).toPandas()
    assert predictions.by_vectors.nunique() > 20
    assert np.allclose(
        predictions.payoff_probability, predictions.by_vectors, rtol=0, atol=1e-14
    )
