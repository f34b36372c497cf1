"""Tests that pruned search matches exhaustive BM25 scoring while leaving most blocks compressed."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotflow import definitions
from lotflow.llm.jobs import best_matches
from lotflow.llm.search import search, top_k_documents
from lotflow.llm.search_index import (
    Bm25,
    PostingList,
    build_index,
    encode_varints,
    split_terms,
    decode_varints,
)
from lotflow.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def plain_terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_bm25_search(rows, queries, k, k1=8, b=75):
    docs = [
        (doc_id, Counter(plain_terms(text)))
        for doc_id, text in rows
        if plain_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    norms = [100 - b + b * tf.total() * len(docs) // total_terms for _, tf in docs]
    results = Counter()
    for item_id, text in set(queries):
        terms = plain_terms(text)
        weights = [
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            for term in terms
        ]
        scores = [
            (
                sum(
                    w * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t, w in zip(terms, weights)
                    if t in tf
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(docs, norms, strict=True)
        ]
        top_k = sorted(
            (hit for hit in scores if hit[0]),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1]),
        )[:k]
        results.update(
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        )
    return results


def make_queries_df(spark, queries):
    return with_conflicting_columns(
        spark.createDataFrame(queries, "item_id bigint, text string")
    )


@pytest.fixture(scope="module")
def shard(spark):
    """Return the posting lists and document count of a single shard."""
    docs_df = documents(
        spark,
        [(doc_id, generate_prose(doc_id, 20 + doc_id % 150)) for doc_id in range(8000)],
        partitions=1,
    )
    metadata_row, *term_rows = build_index(docs_df).collect()
    norms = np.array(metadata_row.norms)
    return {
        row.term: PostingList(row.blocks, row.postings, norms) for row in term_rows
    }, len(norms)


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**31 - 1))))
def test_varint_encoding_round_trips(numbers):
    assert (
        decode_varints(encode_varints(np.array(numbers, np.int32))[0]).tolist()
        == numbers
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aZ9É_/:@[`{ \0\x7f\x80😀", max_size=9), min_size=1, max_size=5)
)
def test_split_terms_matches_reference_regex(texts):
    assert split_terms(pa.array(texts)).to_pylist() == list(map(plain_terms, texts))


@pytest.mark.parametrize(("k", "bm25"), [(10, Bm25()), (3, Bm25(0, 100))])
def test_search_matches_exhaustive_scoring(spark, monkeypatch, k, bm25):
    monkeypatch.setattr("lotflow.llm.search._PART_TERMS", 500)
    rows = [
        (2000 - doc_id, f"everywhere {generate_prose(doc_id % 1100, 400)}")
        for doc_id in range(1200)
    ]
    rows += [
        (doc_id, "everywhere a tie") for doc_id in [*range(3000, 3100), None, 3000]
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "lonely"),
        (None, "lonely"),
        (5000, "lonely"),
    ]
    queries = [
        (item_id, generate_prose(item_id, 3 + item_id)) for item_id in range(25)
    ] + [(25, generate_prose(25, 1500))]
    queries += [
        (30, "A TIE tie"),
        (30, "lonely"),
        (None, "é É"),
        (31, None),
        (32, ""),
        (33, "unheard"),
        queries[0],
    ]
    index_df = materialize(
        build_index(documents(spark, rows), bm25, shard_bytes=200_000)
    )
    assert index_df.select("shard").distinct().count() > 9
    actual_df = search(index_df, make_queries_df(spark, queries), k)
    assert to_multiset(actual_df, *actual_df.columns) == reference_bm25_search(
        rows, queries, k, bm25.k1_tenths, bm25.b_percent
    )


def test_blocks_can_be_read_independently(shard):
    postings = shard[0]["the"]
    doc_ids, impacts = postings.read()
    for blocks in (
        [0],
        [3, 4, 9, 9],
        [len(postings.last_documents) - 1],
        [len(postings.last_documents)],
    ):
        mask = np.isin(postings.blocks_of(doc_ids), blocks)
        assert np.array_equal(
            postings.read(np.array(blocks)), [doc_ids[mask], impacts[mask]]
        )
        assert impacts[mask].max(initial=0) == postings.best_impacts[blocks].max()


def test_pruning_skips_most_postings_and_block_max_skips_more(shard, monkeypatch):
    (posting_lists, num_docs), original_read, decompressed = shard, PostingList.read, []
    queries = [
        [posting_lists[term] for term in sorted(set(words(-seed, 8)))]
        for seed in range(10_000, 10_040)
    ]
    weighted_queries = [
        [
            (int(1000 * math.log(num_docs / len(postings.read()[0]))), postings)
            for postings in query
        ]
        for query in queries
    ]
    total_postings = sum(
        len(postings.read()[0]) for query in queries for postings in query
    )

    def read_spy(postings, *blocks):
        decompressed.append(original_read(postings, *blocks))
        return decompressed[-1]

    def run_queries(prior_scores=((),) * len(weighted_queries)):
        decompressed.clear()
        results = [
            np.array(top_k_documents(query, num_docs, 3, scores)).tolist()
            for query, scores in zip(weighted_queries, prior_scores)
        ]
        return results, sum(len(doc_ids) for doc_ids, _ in decompressed)

    monkeypatch.setattr(PostingList, "read", read_spy)
    results, decoded_with_block_max = run_queries()
    tied_results, decoded_with_prior_scores = run_queries(
        [scores[-1:] * 3 for _, scores in results]
    )
    for postings in {postings for query in queries for postings in query}:
        monkeypatch.setattr(
            postings,
            "best_impacts",
            np.full_like(postings.best_impacts, postings.best_impact),
        )
    baseline_results, decoded_without_block_max = run_queries()
    assert results == baseline_results == tied_results
    assert (
        decoded_with_prior_scores
        < decoded_with_block_max
        < decoded_without_block_max
        < total_postings / 3
    )


def test_term_in_every_document_can_have_zero_idf(spark):
    index_df = materialize(
        build_index(documents(spark, [(doc_id, "the") for doc_id in range(600)]))
    )
    assert search(index_df, make_queries_df(spark, [(1, "the")])).collect() == []


def test_empty_documents_or_queries_return_no_rows(spark):
    for rows, queries in [
        ([], [(1, "a")]),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], []),
    ]:
        assert (
            search(
                materialize(build_index(documents(spark, rows))),
                make_queries_df(spark, queries),
            ).collect()
            == []
        )


def test_job_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(
        definitions.build_statement("best_matches")
    ).to_arrow_table()
    assert_same_rows(best_matches(spark, medium_dir), expected)
