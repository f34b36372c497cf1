"""Tests for the quality and toxicity classifiers: held-out accuracy and edge-case scoring."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from lotflow.llm import jobs, toxicity
from lotflow.llm.jobs import quality_scores, toxicity_scores
from lotflow.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality_model,
    quality_features,
    risk_terms,
    score_quality,
)
from lotflow.llm.spelling import fit_spelling_model
from lotflow.llm.toxicity import fit_toxicity_model
from tests.llm.samples import (
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)

# Synthetic insults in an invented language.
INVENTED_INSULTS = ["grubnik", "zoltwerp", "snargel", "plonkhat"]


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    tokens = words(seed, 40 + seed % 90)
    return [
        " >>> ".join(tokens),
        "?! ".join(tokens).upper(),
        " ".join(tokens[:4] * (10 + seed % 30)),
    ][seed % 3]


def generate_gibberish(seed):
    """Generate synthetic prose with each lowercase letter replaced by a random consonant."""
    rng = random.Random(seed)
    return re.sub(
        "[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), generate_prose(seed)
    )


def pool_adjacent_violators(points):
    """Fit an isotonic regression to (score, label, weight) rows and return the fitted value per score."""
    pools = []
    for score in sorted({score for score, _, _ in points}):
        weighted_labels = [
            (label * weight, weight)
            for point_score, label, weight in points
            if point_score == score
        ]
        pools.append(([score], *map(sum, zip(*weighted_labels, strict=True))))
        while (
            len(pools) > 1
            and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]
        ):
            pools[-2:] = [
                tuple(left + right for left, right in zip(*pools[-2:], strict=True))
            ]
    return {
        score: total / weight for scores, total, weight in pools for score in scores
    }


def generate_toxic_text(seed):
    tokens = words(seed, 100)
    rng = random.Random(seed)
    for pos in rng.sample(range(100), 4):
        tokens[pos] = rng.choice(INVENTED_INSULTS)
    return " ".join(tokens)


def ids(spark, values):
    return with_conflicting_columns(
        spark.createDataFrame([(value,) for value in values], "doc_id bigint")
    )


def held_out(scores_df, data_dir):
    labelled = scores_df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    assert labelled.score.between(0, 1).all()
    return labelled[labelled.held_out]


@pytest.fixture(scope="module")
def mixed_rows():
    return [
        (
            doc_id,
            (
                generate_corrupted_text(doc_id)
                if doc_id % 10 < 3
                else generate_prose(doc_id, 30 + doc_id % 200)
            ),
        )
        for doc_id in range(1000)
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else " ".join(words(doc_id, 100))
            ),
        )
        for doc_id in range(400)
    ]
    rows += [(400, None), (401, ""), (None, "no id"), rows[0]]
    labels = [
        (doc_id, int(doc_id % 5 == 0 and doc_id < 400)) for doc_id in range(402)
    ] + [(None, 1), (1, None), (0, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    return fit_toxicity_model(
        documents(spark, rows), labels_df, trees=4, max_training_rows=300
    )


def test_estimates_class_prior_with_capped_training_rows(spark, mixed_rows):
    trusted_df = ids(
        spark, [doc_id for doc_id in range(0, 1000, 3) if doc_id % 10 >= 3]
    )
    model = fit_quality_model(
        quality_features(documents(spark, mixed_rows)),
        trusted_df,
        max_training_rows=200,
    )
    assert model.prior == pytest.approx(0.72, abs=0.07)


def test_max_training_rows_does_not_drop_unlabelled_rows(spark, mixed_rows):
    trusted_df = ids(spark, range(3, 1000, 10))
    features_df = quality_features(documents(spark, mixed_rows))
    capped_model, full_model = (
        fit_quality_model(features_df, trusted_df, max_training_rows=limit)
        for limit in (100, 1000)
    )
    assert capped_model.weights == pytest.approx(full_model.weights, abs=1e-3)
    assert (capped_model.bias, capped_model.prior) == pytest.approx(
        (full_model.bias, full_model.prior), abs=1e-3
    )


def test_rejects_rare_corruption_types(spark):
    rows = [
        (
            doc_id,
            (
                generate_prose(doc_id, 30 + doc_id % 200)
                if doc_id % 100
                else generate_corrupted_text(doc_id)
            ),
        )
        for doc_id in range(5000)
    ]
    trusted_df = ids(spark, [doc_id for doc_id in range(0, 5000, 3) if doc_id % 100])
    rejected = (
        score_quality(documents(spark, rows), trusted_df).where("score < 0.3").collect()
    )
    assert {row.doc_id for row in rejected} == set(range(0, 5000, 100))


def test_rejects_low_quality_text_without_negative_labels(spark, mixed_rows):
    edge_cases = [
        (1003, generate_prose(1, 40_000)),
        (None, generate_prose(2)),
        (1000, None),
        (1001, ""),
        (1002, " \n"),
        mixed_rows[4],
    ]
    edge_cases += [(1010, generate_prose(3, 300) + " >>> word" * 20_000)]
    trusted_df = ids(
        spark,
        [None, 3, 1000, *(doc_id for doc_id in range(0, 1000, 3) if doc_id % 10 >= 3)],
    )
    scores = score_quality(
        documents(spark, mixed_rows + edge_cases), trusted_df
    ).collect()
    assert len(scores) == len(mixed_rows + edge_cases)
    assert all(
        (row.score >= 0.3) == (row.doc_id is None or row.doc_id % 10 >= 3)
        for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (1000, 1001, 1002)} == {0}


def test_rejects_gibberish_unseen_in_training(spark, mixed_rows):
    docs_df = documents(spark, mixed_rows)
    trusted_df = ids(spark, range(3, 1000, 5))
    spelling_model = fit_spelling_model(docs_df, trusted_df)
    model = fit_quality_model(quality_features(docs_df, spelling_model), trusted_df)
    unseen_df = documents(
        spark,
        [
            (seed, generate_gibberish(seed) if seed % 2 else generate_prose(seed))
            for seed in range(2000, 2040)
        ],
    )
    scores = (
        quality_features(unseen_df, spelling_model)
        .selectExpr("doc_id", model.score())
        .collect()
    )
    assert all(score < 0.05 if doc_id % 2 else score > 0.5 for doc_id, score in scores)


def test_risk_and_gradient_match_reference(spark, monkeypatch):
    monkeypatch.setattr("lotflow.llm.quality._SUMS_PER_TASK", 2)
    rng, prior = np.random.default_rng(0), 0.7
    positives, unlabelled, candidate_weights = (
        rng.normal(size=(count, len(FEATURES))) for count in (30, 200, 3)
    )
    corpus_df = spark.createDataFrame(
        pd.DataFrame(unlabelled, columns=FEATURES)
    ).repartition(5)

    def compute_reference_risks(weights):
        positive_mean, unlabelled_mean = (
            np.mean([1 / (1 + np.exp(-row @ weights)) for row in rows])
            for rows in (positives, unlabelled)
        )
        return np.array(
            [prior * (1 - positive_mean), unlabelled_mean - prior * positive_mean]
        )

    for weights, *terms in zip(
        candidate_weights,
        *risk_terms(candidate_weights, positives, corpus_df, np.asarray, prior),
        strict=True,
    ):
        steps = 1e-6 * np.eye(len(FEATURES))
        gradients = [
            (
                compute_reference_risks(weights + step)
                - compute_reference_risks(weights - step)
            )
            / 2e-6
            for step in steps
        ]
        assert np.allclose(
            np.array(terms).T[: len(FEATURES) + 1],
            [compute_reference_risks(weights), *gradients],
            atol=1e-8,
        )


def test_score_thresholds_are_inclusive(spark):
    assert to_multiset(
        drop_low_quality(documents(spark, [(1, "a b"), (2, "")]), ids(spark, []), 0.5),
        "doc_id",
    ) == {(1,): 1}
    for threshold in (jobs.QUALITY_THRESHOLD, jobs.TOXICITY_THRESHOLD):
        scores_df = spark.createDataFrame(
            [(0, threshold - 1e-15), (1, threshold)], "doc_id bigint, score double"
        )
        assert to_multiset(
            jobs._to_predictions(scores_df, "false", threshold), "doc_id", "predicted"
        ) == {(0, 0): 1, (1, 1): 1}


def test_quality_handles_empty_corpus_or_no_trusted_ids(spark):
    assert score_quality(documents(spark, []), ids(spark, [1])).collect() == []
    assert to_multiset(
        score_quality(documents(spark, [(1, "a b")]), ids(spark, [])), "score"
    ) == {(0.5,): 1}


def test_quality_accuracy_on_held_out_sample(spark, medium_dir):
    rows = held_out(quality_scores(spark, medium_dir), medium_dir)
    assert (rows.predicted == rows.quality).mean() >= 0.97


def test_detects_toxicity_in_unknown_language_and_obfuscated_text(
    spark, toxicity_model
):
    toxic = {doc_id: generate_toxic_text(doc_id) for doc_id in range(1000, 1030)}
    toxic |= {
        1030: generate_toxic_text(1).replace("i", "1").replace("o", "0"),
        None: generate_toxic_text(2),
        1031: generate_toxic_text(3) * 400,
    }
    clean = {doc_id: generate_prose(doc_id) for doc_id in range(2000, 2030)} | {
        2030: None,
        2031: "",
        2032: generate_prose(1, 40_000),
    }
    scores = toxicity_model.score(
        documents(spark, [*toxic.items(), *clean.items(), (2031, "")])
    ).collect()
    assert len(scores) == len(toxic) + len(clean) + 1
    assert all(
        row.score > 0.9 if row.doc_id in toxic else row.score < 0.1 for row in scores
    )
    assert toxicity_model.score(documents(spark, [])).collect() == []


def test_toxicity_features_match_hand_computed_values(spark, toxicity_model):
    # Synthetic test data.
    texts = [
        "You are an 1d1ot!",
        "idiot",
        "you",
        "sooo b a d",
        f"{generate_prose(1, 5000)} stupid stupid",
    ]
    rows = sorted(
        toxicity_model.score(documents(spark, enumerate(texts), partitions=1)).collect()
    )
    assert (
        rows[0].lexicon_density,
        rows[0].second_person_proximity,
        rows[0].lookalike_rate,
    ) == (1 / 4, 1 / 3, 2 / 4)
    assert (rows[0].capitals_rate, rows[0].punctuation_rate) == (1 / 18, 1 / 18)
    assert (
        rows[1].lexicon_hits,
        rows[1].second_person_proximity,
        rows[2].second_person_density,
    ) == (1, 0, 1)
    assert (rows[3].stretch_rate, rows[3].spelled_out_rate) == (1 / 4, 1 / 4)
    assert rows[4].peak_density >= 2 / 200


def test_toxicity_returns_base_rate_for_single_class_or_empty_labels(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    for labels, base_rate in [([(1, 1)], 1), ([], 0)]:
        model = fit_toxicity_model(
            docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
        )
        assert to_multiset(model.score(docs_df), "score") == {(base_rate,): 2}


def test_toxicity_model_fitted_on_empty_corpus_scores_zero(spark):
    model = fit_toxicity_model(
        documents(spark, []),
        spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int"),
    )
    assert to_multiset(model.score(documents(spark, [(1, "a")])), "score") == {(0,): 1}


def test_calibration_matches_isotonic_reference_and_lexicon_is_not_truncated(
    spark, monkeypatch
):
    original_union_all = toxicity.union_all
    points = []

    def spy_union_all(folds):
        out_of_fold_df = original_union_all(folds)
        points.extend(out_of_fold_df.select("raw_score", "toxic", "weight").collect())
        return out_of_fold_df

    monkeypatch.setattr(toxicity, "union_all", spy_union_all)
    markers = [f"marker{i}" for i in range(60_000)]
    rows = [
        (
            doc_id,
            generate_toxic_text(doc_id) if doc_id % 3 == 0 else generate_prose(doc_id),
            doc_id % 3 == 0,
        )
        for doc_id in range(150)
    ]
    rows = [
        (doc_id, text, is_toxic != (doc_id % 7 == 0)) for doc_id, text, is_toxic in rows
    ]
    rows += [
        (200 + seed, " ".join(random.Random(seed).sample(markers, len(markers))), True)
        for seed in range(8)
    ]
    rows += [(300, " ".join(f"harmless{i}" for i in range(500_000)), False)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(label)) for doc_id, _, label in rows], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(
        documents(spark, [row[:2] for row in rows]), labels_df, trees=2
    )
    expected = pool_adjacent_violators(points)
    assert {
        score: model.calibration.predict(score) for score in expected
    } == pytest.approx(expected)
    assert 1 < len(set(expected.values())) < len(expected) and len(
        model.lexicon.hashes
    ) > len(markers)


def test_toxicity_accuracy_and_calibration_on_held_out_sample(spark, medium_dir):
    rows = held_out(toxicity_scores(spark, medium_dir), medium_dir)
    assert (rows.predicted == rows.toxic).mean() >= 0.94
    assert abs(rows.score.mean() - rows.toxic.mean()) < 0.05
