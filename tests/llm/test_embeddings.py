"""Tests that spherical cap filter decoding and embedding similarity links match brute force."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from lotflow.llm.embeddings import ProductCode, embedding_groups, plan_filters
from tests.llm.samples import (
    to_multiset,
    brute_force_components,
    with_conflicting_columns,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    )


def test_decode_returns_exactly_the_matching_filters():
    code = ProductCode.draw(70, 1e-3, seed=1)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(50, 70)))
    directions = np.array(
        [
            np.concatenate(codewords)
            for codewords in product(*(codebook.T for codebook in code.codebooks))
        ]
    )
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    assert np.allclose(
        code.rotate(vectors) @ code.rotate(vectors).T, vectors @ vectors.T, atol=1e-5
    )
    expected = np.nonzero(code.rotate(vectors) @ directions.T >= code.level)
    assert len(expected[0]) > 100 and np.array_equal(code.decode(vectors), expected)


@pytest.mark.parametrize(
    ("table_size", "dimension"), [(100, 3), (10**4, 64), (10**6, 384), (10**9, 64)]
)
def test_recall_at_threshold_holds_across_table_sizes(table_size, dimension):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(300, dimension)))
    neighbors = make_vectors_at_cosine(vectors, 0.93, rng)
    matched_rows = set()
    cap_fraction, num_codes = plan_filters(table_size, 0.93, 0.999)
    for seed in range(num_codes):
        decoded = map(
            ProductCode.draw(dimension, cap_fraction, seed).decode, (vectors, neighbors)
        )
        matched_rows |= {
            row
            for row, _ in set.intersection(
                *(set(zip(*hits, strict=True)) for hits in decoded)
            )
        }
    assert len(matched_rows) >= 297


def test_groups_match_brute_force_on_clusters_chains_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(150, 32)))
    vectors = [
        *centroids,
        *make_vectors_at_cosine(centroids[:25], 0.931, rng) * 7,
        *make_vectors_at_cosine(centroids[25:50], 0.929, rng),
    ]
    vectors += [
        *make_vectors_at_cosine(np.tile(centroids[60], (80, 1)), 0.97, rng),
        *[centroids[61]] * 60,
    ]
    for _ in range(12):
        vectors.append(make_vectors_at_cosine(vectors[-1], 0.95, rng))
    rows = [(1000 - i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    rows += [
        rows[0],
        (None, rows[1][1], 1),
        (1, rows[2][1], 2),
        (2, [1.0, 0.0], 1),
        (3, [1e300, 1e299], 1),
    ]
    rows += [(4, [1.0, 0.0, 0.0], 1)]
    valid_vectors = [
        l2_normalize(np.array(vector) / max(map(abs, vector))) for _, vector, _ in rows
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows += [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (5, [1.0], None),
        (6, [1.0], None),
    ]

    def are_linked(i, j):
        is_comparable = (
            j < len(valid_vectors)
            and rows[i][2] == rows[j][2]
            and len(valid_vectors[i]) == len(valid_vectors[j])
        )
        return is_comparable and valid_vectors[i] @ valid_vectors[j] >= 0.93

    ids = [row[0] for row in rows]
    groups = zip(ids, brute_force_components(ids, are_linked), strict=True)
    expected = Counter(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (n_links, component_id) in groups
    )
    assert (
        to_multiset(
            embedding_groups(table(spark, rows), tile_rows=16),
            "vec_id",
            "n_links",
            "component_id",
            "kept",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, [])).collect() == []
