"""Tests that each pipeline stage takes effect on a small synthetic corpus and handles edge-case rows."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotflow.llm.tokens import read_tokenizer
from lotflow.sources.scratch import materialize
from tests.llm.samples import to_multiset, documents, generate_prose

BENCHMARK_ITEM = generate_prose(900, 36)

# Fake secret, for testing only.
SECRET = "9f3b7c1d5e8a2046bd91"

CLEAN_DOCS = {doc_id: generate_prose(doc_id, 60 + doc_id) for doc_id in range(150)} | {
    150: generate_prose(150, 30_000),
    None: generate_prose(151),
}

# Deliberately corrupted synthetic texts.
LOW_QUALITY_DOCS = {
    doc_id: generate_prose(doc_id).upper().replace(" ", "!! ")
    for doc_id in range(200, 240)
} | {240: None, 241: ""}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[140] + " One more.",
    302: CLEAN_DOCS[150].replace(".", ",", 3),
}
CONTAMINATED_DOCS = {
    400: f"{generate_prose(400)} {BENCHMARK_ITEM} {generate_prose(401)}"
}
DOCS_WITH_SECRET = {
    500: f"{generate_prose(500, 200)} token = {SECRET} {generate_prose(501, 200)}"
}
EXPECTED_DOCS = CLEAN_DOCS | {500: DOCS_WITH_SECRET[500].replace(SECRET, "<SECRET>")}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRET
        ).items(),
        (2, CLEAN_DOCS[2]),
    ]
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.range(0, 150, 2).selectExpr("id AS doc_id", "1 AS quality"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_content(spark, data_dir, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, sf_dir):
            stage_inputs[name] = (
                docs_df.dtypes,
                to_multiset(docs_df, "doc_id"),
                docs_df.filter("n_chars <> length(text)").count(),
            )
            return stage(spark, docs_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()

    schemas, ids, length_mismatches = zip(*stage_inputs.values(), strict=True)
    assert all(schema == schemas[0] for schema in schemas) and not any(
        length_mismatches
    )
    removed = [
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(ids, ids[1:], strict=False)
    ]
    assert removed == [
        set(LOW_QUALITY_DOCS),
        {2, *DUPLICATE_DOCS},
        set(CONTAMINATED_DOCS),
        set(),
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokens_by_doc = {}
    for chunk in chunks:
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.token_ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == EXPECTED_DOCS


@pytest.mark.parametrize("name", ["near_duplicates", "decontamination", "secrets"])
def test_later_stages_keep_null_and_empty_texts(spark, data_dir, name):
    rows = [
        (1, None),
        (2, ""),
        (None, None),
        (3, "a text"),
        (3, "another under the same id"),
    ]
    assert to_multiset(
        dict(corpus_pipeline.STAGES)[name](spark, documents(spark, rows), data_dir),
        "doc_id",
        "text",
    ) == Counter(rows)


def test_empty_corpus_returns_no_rows(spark, data_dir):
    docs_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert docs_df.collect() == []
