"""Tests that sequence packing preserves all tokens, respects harmonic size classes and keeps padding low."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotflow.llm.jobs import packed_sequences
from lotflow.llm.packing import HarmonicConfig, assemble_sequences, pack_documents
from lotflow.llm.tokens import make_encoder, read_tokenizer
from tests.llm.samples import documents, generate_prose


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return make_encoder(read_tokenizer())


def group_by_sequence(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text(" \n\t\u00a0\x1c'sre1é."))
@example(text="a <|endoftext|> b")
@example(text=" " * 1_500_000 + "x")
def test_fast_encoder_matches_reference_tokenizer(encode, plain_ids, text):
    assert encode(text).tolist() == plain_ids(text)


def test_encoder_falls_back_to_library_for_other_tokenizer_types():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert make_encoder(tokenizer_json)("Two  Words").tolist() == expected


@given(
    st.integers(1, 5000),
    st.integers(1, 1024),
    st.integers(1, 20),
    st.none() | st.integers(0, 64),
)
def test_chunks_cover_document_and_respect_max_slack(
    num_tokens, capacity, num_classes, max_slack
):
    config = HarmonicConfig(capacity, num_classes, max_slack)
    lengths = list(config.cut(num_tokens))
    assert sum(lengths) == num_tokens and all(
        0 < length <= capacity for length in lengths
    )
    if max_slack is None:
        assert len(lengths) == -(-num_tokens // capacity)
    else:
        assert all(
            capacity // k - n <= max_slack
            for n in lengths
            if (k := config.size_class(n)) < num_classes
        )


def test_edge_case_documents_round_trip_through_sequences(spark, plain_ids):
    rows = [(doc_id, generate_prose(doc_id, 1 + doc_id % 40)) for doc_id in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_prose(0, 30_000)),
        (None, "no id 😀"),
        (7, rows[7][1]),
    ]
    packed_df = pack_documents(
        documents(spark, rows), HarmonicConfig(capacity=64, classes=5, max_slack=4)
    )
    chunks = packed_df.collect()
    assembled = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df, 64, 9).collect()
    }

    actual = Counter()
    for chunk in chunks:
        token_ids = assembled[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        actual.update(
            (chunk.doc_id, pos, token)
            for pos, token in enumerate(token_ids, chunk.start)
        )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*plain_ids(text), 0])
    )

    underfilled_counts = Counter()
    for sequence_id, sequence_chunks in group_by_sequence(chunks).items():
        (k,) = {chunk.size_class for chunk in sequence_chunks}
        num_tokens = sum(chunk.length for chunk in sequence_chunks)
        assert assembled[sequence_id][num_tokens:].tolist() == [9] * (64 - num_tokens)
        assert (
            k == 5
            or len(sequence_chunks) <= k
            and all(64 / (k + 1) < chunk.length <= 64 / k for chunk in sequence_chunks)
        )
        underfilled_counts[k] += len(sequence_chunks) < k
    assert max(underfilled_counts.values()) <= 3


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_job_packs_sample_with_low_padding_and_no_shuffle(spark, medium_dir, plain_ids):
    packed_df = packed_sequences(spark, medium_dir)
    assert "Exchange" not in packed_df._jdf.queryExecution().executedPlan().toString()
    tokens_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 0]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    chunks = packed_df.collect()
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start : chunk.start + chunk.length], "<u4")
        )
    assert (
        sum(chunk.length for chunk in chunks)
        == sum(map(len, tokens_by_doc.values()))
        > 0.97 * 1024 * len(group_by_sequence(chunks))
    )
