"""Test that fragments form a monoid and that alignments and links match an unchunked reference implementation."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotflow.llm import alignment
from lotflow.llm.alignment import Fragment, align_tokens
from lotflow.llm.jobs import tokenizer_agreement
from lotflow.llm.splicing import Chunking, Tokens
from lotflow.llm.token_links import count_links, score_links, summarise_alignments
from lotflow.llm.tokens import DEFAULT_PIECE_MODEL, read_model, read_tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, to_multiset, documents, generate_prose

SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_proto=read_model(None, DEFAULT_PIECE_MODEL)
)
BYTE_LEVEL_TOKENIZER = Tokenizer.from_str(read_tokenizer())
BYTE_LEVEL_TOKENIZER.encode_special_tokens = True

COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_prose(1)),
    (None, generate_prose(1)),
    (0, "a"),
    (0, "a"),
]

TEXT_LENGTH = 30
OFFSETS = st.sets(st.integers(1, TEXT_LENGTH - 1)).map(
    lambda inner_offsets: [*sorted(inner_offsets), TEXT_LENGTH]
)


def split_into_aligned_groups(a, b):
    """Split two {end offset: token ID} mappings at their shared boundaries into (start, a_ids, b_ids) groups."""
    groups, start, group_ids = [], 0, ([], [])
    for end in sorted({*a, *b}):
        for token_ids, ids_by_end in zip(group_ids, (a, b), strict=True):
            token_ids += [ids_by_end[end]] if end in ids_by_end else []
        if end in a and end in b:
            groups.append((start, *group_ids))
            start, group_ids = end, ([], [])
    return groups


def reference_groups(text):
    if not text:
        return []
    a = BYTE_LEVEL_TOKENIZER.encode(f" {text}")
    b = SENTENCEPIECE_TOKENIZER.encode(text)
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if SENTENCEPIECE_TOKENIZER.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b, SENTENCEPIECE_TOKENIZER.id_to_piece(b), strict=True)
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    end_offsets = accumulate(map(len, a.tokens)), accumulate(map(len, pieces))
    return split_into_aligned_groups(
        *(
            dict(zip(ends, ids, strict=True))
            for ends, ids in zip(end_offsets, (a.ids, b), strict=True)
        )
    )


def reference_alignment_stats(rows):
    aligned_docs = [
        (doc_id, [group[1:] for group in reference_groups(text)])
        for doc_id, text in rows
    ]
    link_counts = Counter(
        (a[-1], b[-1]) for _, groups in aligned_docs for a, b in groups
    )
    max_counts = Counter()
    stats = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in aligned_docs:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        scores = sum(link_counts[link] == max_counts[link[1]] for link in links), sum(
            link_counts[link] for link in links
        )
        stats[
            doc_id,
            *sizes,
            *scores,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        ] += 1
    return stats


def extract_groups(runs):
    return [
        (list(run["a_ids"][slice(*a_range)]), list(run["b_ids"][slice(*b_range)]))
        for run in sorted(runs, key=lambda run: run["start"])
        for a_range, b_range in zip(
            pairwise([0, *run["a_ends"]]), pairwise([0, *run["b_ends"]]), strict=True
        )
    ]


@pytest.fixture(scope="module")
def runs(spark):
    return align_tokens(documents(spark, ROWS), chunking=Chunking(301, 40), fan_in=5)


@given(OFFSETS, OFFSETS, OFFSETS, st.randoms())
def test_fragment_merge_is_associative(a_ends, b_ends, chunk_ends, rng):
    def tokens_in_range(ends, start, stop):
        return Tokens(
            *[np.array([end for end in ends if start < end <= stop], np.int64)] * 2
        )

    spans = pairwise([0, *chunk_ends])
    fragments = [
        Fragment.of(
            span[0], tokens_in_range(a_ends, *span), tokens_in_range(b_ends, *span)
        )
        for span in spans
    ]
    fragments.insert(rng.randint(0, len(fragments)), Fragment())
    while len(fragments) > 1:
        index = rng.randrange(len(fragments) - 1)
        fragments[index : index + 2] = [fragments[index] + fragments[index + 1]]
    expected = split_into_aligned_groups(
        *({end: end for end in ends} for ends in (a_ends, b_ends))
    )
    assert extract_groups(fragments[0].closed) == [group[1:] for group in expected]
    assert fragments[0].prefix == fragments[0].suffix == ([], [])


def test_runs_match_reference_groups_and_start_at_group_boundaries(runs):
    actual = runs.filter("doc_id > 0").collect()
    for doc_id, text in list(enumerate(EDGE_CASE_TEXTS))[1:]:
        doc_runs, expected = [
            run for run in actual if run.doc_id == doc_id
        ], reference_groups(text)
        assert extract_groups(doc_runs) == [group[1:] for group in expected]
        assert doc_runs and {run.start for run in doc_runs} <= {
            0,
            *(start for start, *_ in expected),
        }


def test_links_and_digests_match_reference(runs):
    assert to_multiset(
        score_links(summarise_alignments(runs)), *COLUMNS
    ) == reference_alignment_stats(ROWS)


def test_tree_reduce_shuffles_only_prefixes_and_suffixes(spark, monkeypatch):
    original_map_groups = alignment.map_groups
    level_stats = []

    def spy_map_groups(df, *args, **kwargs):
        level_stats.append(
            df.selectExpr("count(*)", "max(size(flatten(prefix || suffix)))").first()
        )
        assert "closed" not in df.columns
        return original_map_groups(df, *args, **kwargs)

    monkeypatch.setattr(alignment, "map_groups", spy_map_groups)
    align_tokens(
        documents(spark, [(1, "word " * 12_800)]), chunking=Chunking(1000, 64), fan_in=4
    )
    assert [count for count, _ in level_stats] == [64, 16, 4] and max(
        num_tokens for _, num_tokens in level_stats
    ) < 10


def test_count_links_marks_all_tied_pairs_as_best(spark):
    pairs = [a_id << 32 | b_id for a_id, b_id in [(1, 7), (2, 7), (3, 7), (3, 8)]]
    rows = [(pairs, [2, 1, 1, 1]), (pairs[1:2], [1])]
    counts = count_links(
        spark.createDataFrame(rows, "pairs array<bigint>, repeats array<bigint>")
    )
    expected = {(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (3, 8, 1, True)}
    assert set(to_multiset(counts, "a_id", "b_id", "count", "is_best")) == expected


def test_tokenizer_agreement_matches_reference(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = tokenizer_agreement(spark, small_dir)
    assert actual.columns == COLUMNS and to_multiset(
        actual, *COLUMNS
    ) == reference_alignment_stats(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_links(summarise_alignments(align_tokens(documents(spark, [])))).collect()
        == []
    )
