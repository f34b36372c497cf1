"""Tests that spliced chunks yield the same tokens as encoding the full text with the reference tokenizer."""

import logging
import os
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotflow.llm import splicing
from lotflow.llm.jobs import CONTEXT_TOKENS, token_counts
from lotflow.llm.splicing import Chunking, Tokens, iter_chunk_tokens, iter_windows
from lotflow.llm.token_counts import count_tokens
from lotflow.llm.tokens import (
    DEFAULT_PIECE_MODEL,
    DEFAULT_TOKENIZER,
    Vocabulary,
    read_model,
    read_tokenizer,
)
from tests.llm.samples import EDGE_CASE_TEXTS, to_multiset, documents, generate_prose

TOKENIZER_NAMES = [DEFAULT_PIECE_MODEL, DEFAULT_TOKENIZER]
VOCABULARIES = {name: Vocabulary.of(read_model(None, name)) for name in TOKENIZER_NAMES}

SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_proto=read_model(None, DEFAULT_PIECE_MODEL)
)
BYTE_LEVEL_TOKENIZER = Tokenizer.from_str(read_tokenizer())
BYTE_LEVEL_TOKENIZER.encode_special_tokens = True
REFERENCE_ENCODERS = dict(
    zip(
        TOKENIZER_NAMES,
        [
            SENTENCEPIECE_TOKENIZER.encode,
            lambda text: BYTE_LEVEL_TOKENIZER.encode(text).ids,
        ],
        strict=True,
    )
)

REPEATED_SUBSTRINGS = st.tuples(
    st.sampled_from([*"a \n'.=0é😀𠀀", "'ll", "re", "ab", " the", "-_"]),
    st.integers(1, 40),
)


def tokenize_in_chunks(name, text, chunking):
    windows = iter_windows(text.encode(), chunking)
    return [
        chunk
        for window in windows
        for chunk in iter_chunk_tokens(VOCABULARIES[name], window, chunking.chunk_bytes)
    ]


def chunk_boundaries_match(chunks):
    return all(
        stop is not None and stop == start
        for (_, _, stop), (_, start, _) in pairwise(chunks)
    )


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(REPEATED_SUBSTRINGS, min_size=1, max_size=12),
    st.integers(1, 90),
    st.integers(1, 70),
)
def test_chunks_with_aligned_boundaries_match_full_text_tokens(
    name, runs, chunk_bytes, overlap_bytes
):
    text = "".join(substring * count for substring, count in runs)
    chunking = Chunking(chunk_bytes, overlap_bytes)
    while not chunk_boundaries_match(
        chunks := tokenize_in_chunks(name, text, chunking)
    ):
        chunking = chunking.widened()
    assert [
        token for tokens, *_ in chunks for token in tokens.ids
    ] == REFERENCE_ENCODERS[name](text)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(REPEATED_SUBSTRINGS, min_size=1, max_size=12),
    st.integers(1, 90),
    st.integers(1, 70),
)
def test_chunks_with_different_overlaps_can_be_spliced(
    name, runs, chunk_bytes, overlap_bytes
):
    text = "".join(substring * count for substring, count in runs)
    chunking = Chunking(chunk_bytes, overlap_bytes)
    chunks = tokenize_in_chunks(name, text, chunking)
    while not chunk_boundaries_match(chunks):
        chunking = chunking.widened()
        widened_chunks = enumerate(tokenize_in_chunks(name, text, chunking))
        chunks = [
            (
                chunks[i]
                if chunk_boundaries_match(chunks[max(i - 1, 0) : i + 2])
                else widened
            )
            for i, widened in widened_chunks
        ]
    assert [
        token for tokens, *_ in chunks for token in tokens.ids
    ] == REFERENCE_ENCODERS[name](text)


@pytest.mark.parametrize(
    ("name", "space"), list(zip(TOKENIZER_NAMES, ["", " "], strict=True))
)
@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text(" ab's1.\n\t\x1c\x85\xa0\u3000éü😀"), max_size=4))
def test_per_word_encoding_matches_reference(name, space, texts):
    actual = VOCABULARIES[name].spaced().encode_many(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        REFERENCE_ENCODERS[name](text and space + text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_token_byte_lengths_sum_to_utf8_length(name):
    for start in range(0, 0x20000, 0x400):
        code_points = (
            code
            for code in range(start, start + 0x400)
            if not 0xD800 <= code < 0xE000 and code != 0x2581
        )
        text = "a" + "".join(map(chr, code_points))
        assert Tokens.of(VOCABULARIES[name], VOCABULARIES[name].encode(text)).ends[
            -1
        ] == len(text.encode())


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.of(read_model(None, "word_bpe_49k.json"))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_counts_match_reference_after_widening_overlaps(spark, caplog, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(1)),
        (None, generate_prose(1)),
        (0, "another text under a reused id"),
    ]
    with caplog.at_level(logging.INFO, splicing.__name__):
        counts_df = count_tokens(
            documents(spark, rows),
            f"{os.environ['TOKENIZER_DIR']}/{name}",
            Chunking(301, 40),
        )
    expected = Counter(
        (doc_id, len((text or "").encode()), len(REFERENCE_ENCODERS[name](text or "")))
        for doc_id, text in rows
    )
    assert to_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert "widening" in caplog.text


def test_chunks_of_one_document_are_distributed_across_all_tasks(spark, monkeypatch):
    original_materialize = splicing.materialize
    file_counts = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "n_tokens" in df.columns:
            file_counts.append(
                materialized_df.selectExpr("input_file_name()").distinct().count()
            )
        return materialized_df

    monkeypatch.setattr(splicing, "materialize", materialize_spy)
    text = generate_prose(1, 100_000)
    assert count_tokens(documents(spark, [(1, text)])).first().n_tokens == len(
        SENTENCEPIECE_TOKENIZER.encode(text)
    )
    assert file_counts == [3]


def test_boundary_mismatch_retry_cost_is_independent_of_text_length(spark, monkeypatch):
    original_materialize = splicing.materialize
    rows_per_pass = []
    reencoded_counts = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "n_tokens" in df.columns:
            rows_per_pass.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(splicing, "materialize", materialize_spy)
    for num_words in (5_000, 50_000):
        text, rows_per_pass[:] = (
            f"{generate_prose(1, 1000)} x{'a' * 3001} {generate_prose(2, num_words)}",
            [],
        )
        counts_df = count_tokens(
            documents(spark, [(1, text)]), chunking=Chunking(1001, 64)
        )
        assert counts_df.first().n_tokens == len(SENTENCEPIECE_TOKENIZER.encode(text))
        reencoded_counts.append(sum(rows_per_pass[1:]))
    assert 0 < reencoded_counts[0] == reencoded_counts[1] < rows_per_pass[0] / 10


def test_job_flags_only_texts_over_context_limit(spark, tmp_path):
    rows = [
        (size, " ".join(["the"] * size))
        for size in (CONTEXT_TOKENS, CONTEXT_TOKENS + 1)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        token_counts(spark, str(tmp_path)), "n_tokens", "over_limit"
    ) == {(4096, False): 1, (4097, True): 1}


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []
