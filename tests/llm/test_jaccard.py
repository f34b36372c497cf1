"""Tests that the Jaccard similarity join and its helpers match brute-force implementations."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotflow import definitions
from lotflow.llm import links
from lotflow.llm.jaccard import jaccard_components, jaccard_groups
from lotflow.llm.jobs import similar_documents
from lotflow.llm.links import connected_components
from lotflow.llm.sparse import SparseRows
from lotflow.llm.words import Characters, build_whitespace_symbol_table
from tests.comparison import assert_same_rows
from tests.llm.samples import to_multiset, brute_force_components, documents, words

ALPHABET = build_whitespace_symbol_table()
GAP_PAIRS = list(product(range(0, 150, 6), range(150, 300, 6)))


def reference_tokenize(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def shingles(text, n):
    tokens = reference_tokenize(text)
    return {
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, min(len(tokens), 1)))
    }


def make_edge_case_corpus():
    rng, texts = random.Random(0), []
    for seed, (size, num_copies, max_edits) in enumerate(
        [(150, 70, 5), (60, 12, 2), (24, 8, 1), (20_000, 3, 500)]
    ):
        for _ in range(num_copies):
            tokens = words(seed, size)
            for pos in rng.sample(range(size), rng.randint(0, max_edits)):
                tokens[pos] = rng.choice(["the", "of", f"edit{rng.randrange(50)}"])
            texts.append(" ".join(tokens))
    # Add a chain with disjoint endpoints, documents sharing a passage, and pairs at and just below each threshold.
    texts += [
        " ".join(words(9, 400)[start : start + 100]) for start in range(0, 240, 6)
    ]
    texts += [
        " ".join(words(10, 80) + words(seed, seed - 20)) for seed in range(20, 60)
    ]
    texts += [" ".join(f"w{pos}" for pos in range(size)) for size in (19, 20, 23, 24)]
    texts += [None, None, "", " \t\n", "One", "one\n", "É", "é"]
    texts += ["a b", "A\tB", "b a", "a b", "a\0", "x " * 99, "x " * 9]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text under a reused id"),
        (None, "one"),
        (None, "alone"),
    ]


@pytest.fixture
def tiles(monkeypatch):
    """Count the tiles in which each (block, node) pair appears."""
    original_map_groups = links.map_groups
    tile_counts = Counter()

    def spy_map_groups(df, *args, **kwargs):
        tile_counts.update(to_multiset(df, "block", "node"))
        return original_map_groups(df, *args, **kwargs)

    monkeypatch.setattr(links, "map_groups", spy_map_groups)
    return tile_counts


@settings(deadline=None)
@given(st.lists(st.text("abAé \n\0😀", max_size=12), min_size=1, max_size=5))
def test_words_map_one_to_one_to_hashes(texts):
    actual = Characters.of(pa.array(texts)).words(ALPHABET)
    expected = [reference_tokenize(text) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    pairs = set(zip(actual.hashes.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@pytest.mark.parametrize("filled", [0, 0.01, 0.2, 1])
def test_sparse_product_matches_dense_product(filled):
    rng = np.random.default_rng(0)
    dense = (rng.random((90, 300)) < filled * rng.random(300)) * rng.integers(1, 9, 300)
    indices_and_values = (
        [np.flatnonzero(row) - 150 for row in dense],
        [row[row > 0] for row in dense],
    )
    matrix = SparseRows.of(
        *(
            pa.chunked_array([column], pa.list_(pa.int64()))
            for column in indices_and_values
        )
    )
    assert (
        matrix.product(slice(0, 60), slice(30, 90)) == dense[:60] @ (dense[30:] > 0).T
    ).all()


@pytest.mark.parametrize(
    ("n", "threshold", "tile_rows"), [(4, "0.85", 8), (5, "0.8", 512)]
)
def test_groups_and_link_counts_match_brute_force(spark, n, threshold, tile_rows):
    rows = make_edge_case_corpus()
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, n) for _, text in rows]

    def are_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and overlap >= Fraction(threshold) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    groups = brute_force_components(ids, are_linked)
    expected = Counter(
        (doc_id, len(doc_shingles), *group)
        for doc_id, doc_shingles, group in zip(ids, shingle_sets, groups, strict=True)
    )
    groups_df = jaccard_groups(documents(spark, rows), n, float(threshold), tile_rows)
    assert (
        to_multiset(groups_df, "doc_id", "n_shingles", "n_links", "component_id")
        == expected
    )

    components_df = jaccard_components(
        documents(spark, rows), n, float(threshold), tile_rows // 4
    )
    assert to_multiset(components_df, "doc_id", "is_linked", "component_id") == Counter(
        (doc_id, n_links > 0, component_id)
        for doc_id, (n_links, component_id) in zip(ids, groups, strict=True)
    )


def test_large_near_duplicate_cluster_uses_few_tiles_per_row(spark, tiles):
    # Each copy omits a different pair of words, so none are collapsed as duplicates.
    copies = (
        [word for pos, word in enumerate(words(0, 300)) if pos not in gaps]
        for gaps in GAP_PAIRS
    )
    components_df = jaccard_components(
        documents(spark, enumerate(map(" ".join, copies))), tile_rows=16
    )
    assert to_multiset(components_df, "component_id") == {(0,): len(GAP_PAIRS)}
    assert (
        len({node for _, node in tiles}) == len(GAP_PAIRS) and max(tiles.values()) <= 4
    )


def test_two_clusters_in_one_block_scale_linearly_and_merge_on_single_link(
    spark, tiles
):
    def generate_clusters(cluster_size):
        # The clusters share 170 words, which puts them in the same block. Another 20 words each keep them separate.
        for cluster, i in product(range(2), range(cluster_size)):
            text = [f"w{pos}" for pos in range(170)] + [
                f"m{cluster}x{pos}" for pos in range(20)
            ]
            yield " ".join(
                [f"head{cluster}x{i // 2}", *text, f"tail{cluster}x{(i + 1) // 2}"]
            )
        # Unrelated documents give those 20 words a higher document frequency than the shared ones.
        for cluster, i in product(range(2), range(2 * cluster_size)):
            yield " ".join(
                [f"m{cluster}x{pos}" for pos in range(20)] + [f"own{cluster}x{i}"]
            )

    def count_components_and_tile_rows(texts):
        tiles.clear()
        components_df = jaccard_components(
            documents(spark, enumerate(texts)), n=1, threshold=0.85, tile_rows=8
        )
        return len(to_multiset(components_df, "component_id")), tiles.total()

    (small_components, small_rows), (large_components, large_rows) = (
        count_components_and_tile_rows(generate_clusters(40)),
        count_components_and_tile_rows(generate_clusters(160)),
    )
    assert (
        small_components == large_components == 4
        and 3 * 80 < small_rows
        and large_rows <= 5 * small_rows
    )
    # The bridge links to the entire first cluster, but in the second only to the document with the same head and tail.
    cluster_words = [
        f"m{cluster}x{pos}"
        for cluster, size in enumerate([20, 9])
        for pos in range(size)
    ]
    bridge = " ".join(
        [*(f"w{pos}" for pos in range(170)), *cluster_words, "head1x3", "tail1x3"]
    )
    bridge_shingles = shingles(bridge, 1)
    shingle_sets = [shingles(text, 1) for text in generate_clusters(40)]
    assert (
        sum(
            len(bridge_shingles & doc_shingles)
            >= 0.85 * len(bridge_shingles | doc_shingles)
            for doc_shingles in shingle_sets
        )
        == 41
    )
    assert count_components_and_tile_rows([*generate_clusters(40), bridge])[0] == 3


def test_tiles_of_large_blocks_are_evenly_distributed(spark, monkeypatch):
    original_map_groups = links.map_groups
    tile_numbers = []

    def spy_map_groups(df, *args, number, **kwargs):
        tile_numbers.extend(
            row[0]
            for row in df.filter("strips > 1")
            .selectExpr(number, *links._TILE_KEY)
            .distinct()
            .collect()
        )
        return original_map_groups(df, *args, number=number, **kwargs)

    monkeypatch.setattr(links, "map_groups", spy_map_groups)
    nodes_df = spark.range(900).selectExpr(
        "id AS node", "1L AS copies", "array(id % 3, 3 + id % 2) AS blocks"
    )
    links.link_in_blocks(
        nodes_df,
        lambda rows: lambda left, right: np.zeros((1, 1), bool),
        "1",
        tile_rows=100,
    )
    assert sorted(tile_numbers) == list(range(3 * 6 + 2 * 15))


def test_templated_documents_are_compared_once_and_retain_all_links(spark, tiles):
    def fill_template(seed, doc_id, num_fields):
        return doc_id, " ".join(
            [*words(seed, 104), *(f"field{doc_id}-{pos}" for pos in range(num_fields))]
        )

    # Two documents with 20 added words share 100 of 140 shingles, but each shares 100 of 120 with the blank template.
    rows = [fill_template(0, doc_id, 1) for doc_id in [0, *range(500)]]
    rows += [
        fill_template(1, 600, 0),
        *(fill_template(1, doc_id, 20) for doc_id in range(601, 700)),
    ]
    rows += [fill_template(2, doc_id, 20) for doc_id in range(700, 703)]
    singletons = {(doc_id, 0): 1 for doc_id in range(700, 703)}
    actual = to_multiset(
        jaccard_groups(documents(spark, rows)), "component_id", "n_links"
    )
    assert actual == {(0, 500): 501, (600, 99): 1, (600, 1): 99} | singletons
    assert tiles.total() == 4


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (999, 500),
        (7, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [999, *range(500, 600)], 500
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_similar_documents_job_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        definitions.build_statement("similar_documents")
    ).to_arrow_table()
    assert_same_rows(similar_documents(spark, medium_dir), expected)
