"""Tests for local alignment against a Smith-Waterman reference and for detection of synthetic benchmark leaks."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotflow.llm import decontamination
from lotflow.llm.decontamination import find_local_alignment, find_leaks
from tests.llm.samples import (
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEMS = {
    1: words(1, 40),
    2: words(2, 16),
    3: words(3, 400),
    4: "to be or not".split(),
    5: ["of", "the"],
}


def reference_alignment_score(item, passage, weights=None):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        weight = 1 if weights is None else weights[i]
        for j, passage_word in enumerate(passage):
            diagonal_score = (
                scores[i][j] + (2 if item_word == passage_word else -1) * weight
            )
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] - weight, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def get_leak_scores(spark, texts, items):
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    result_df = find_leaks(
        docs_df,
        benchmark(
            spark, [(item_id, " ".join(item)) for item_id, item in items.items()]
        ),
    )
    return {
        (row.doc_id, leak.item_id): leak.score
        for row in result_df.collect()
        for leak in row.leaks
    }


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def make_contaminated_text(leaked_words, before=30):
    return f"😀 {generate_prose(50, before)} {' '.join(leaked_words)} {generate_prose(51, 30)}"


@pytest.fixture(scope="module")
def searched(spark):
    item = BENCHMARK_ITEMS[1]
    texts = {
        1: make_contaminated_text(item),
        2: make_contaminated_text([f"{word.upper()}," for word in item]),
        3: make_contaminated_text(
            ["other" if pos % 5 == 2 else word for pos, word in enumerate(item)]
        ),
        4: make_contaminated_text(
            item[:10] + ["three", "more", "words"] + item[10:25] + item[27:]
        ),
        5: make_contaminated_text(item, before=50_000),
        6: make_contaminated_text(item, before=240),
        7: make_contaminated_text(BENCHMARK_ITEMS[2] + item[:30]),
        8: make_contaminated_text(BENCHMARK_ITEMS[3][200:330]),
        9: make_contaminated_text(BENCHMARK_ITEMS[4]),
        20: make_contaminated_text(item[:12]),
        21: make_contaminated_text(sorted(item)),
        22: make_contaminated_text(BENCHMARK_ITEMS[4][:3] + BENCHMARK_ITEMS[5]),
        23: None,
        24: "",
        None: " ".join(BENCHMARK_ITEMS[2]),
    }
    texts |= {doc_id: generate_prose(doc_id, 300) for doc_id in range(100, 300)}
    texts |= {
        doc_id: f"{generate_prose(doc_id, 9)} {' '.join(BENCHMARK_ITEMS[2])} {generate_prose(-doc_id, 5)}"
        for doc_id in range(1000, 1200)
    }
    items = [(item_id, " ".join(item)) for item_id, item in BENCHMARK_ITEMS.items()]
    items += [items[0], (6, None), (7, ""), (None, generate_prose(99))]
    results = find_leaks(
        documents(spark, [*texts.items(), (1, texts[1])]), benchmark(spark, items)
    ).collect()
    assert len(results) == len(texts) + 1
    return texts, {row.doc_id: row for row in results}


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=14)] * 2)
def test_alignment_matches_reference(item, passage):
    score, start, stop = find_local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


@given(*[st.lists(st.integers(0, 9), min_size=1, max_size=14).map(np.array)] * 2)
def test_alignment_meeting_min_score_is_not_pruned(item, passage):
    best = find_local_alignment(item, passage)
    assert find_local_alignment(item, passage, wanted=best[0]) == best


@given(
    st.lists(st.tuples(st.integers(0, 3), st.booleans()), min_size=1),
    st.lists(st.integers(0, 3), min_size=1),
)
def test_masked_words_add_no_score_or_penalty(words_with_mask, passage):
    item, mask = map(np.array, zip(*words_with_mask, strict=True))
    expected = reference_alignment_score(item, passage, mask.tolist())
    assert find_local_alignment(item, np.array(passage), expected, mask)[0] == expected


def test_seed_only_match_is_pruned():
    item = np.arange(20)
    passage = np.array([50, 3, 4, 5, 51, 19])
    assert (
        find_local_alignment(item, passage),
        find_local_alignment(item, passage, wanted=20),
    ) == ((6, 1, 4), (0, 0, 0))


def test_detects_edited_offset_and_repeated_copies_without_false_positives(searched):
    _, results = searched
    assert {doc_id for doc_id, row in results.items() if row.contaminated} == {
        None,
        *range(1, 10),
        *range(1000, 1200),
    }


def test_leak_scores_penalize_edits(searched):
    _, results = searched
    scores = {
        doc_id: [(leak.item_id, leak.score) for leak in results[doc_id].leaks]
        for doc_id in (2, 3, 4, 7)
    }
    assert scores == {
        2: [(1, 1)],
        3: [(1, (64 - 8) / 80)],
        4: [(1, (76 - 5) / 80)],
        7: [(2, 1), (1, 0.75)],
    }


def test_spans_are_code_point_offsets_into_full_text(searched):
    texts, results = searched
    for doc_id in (1, 5, 6):
        (leak,) = results[doc_id].leaks
        assert texts[doc_id][leak.start : leak.end] == " ".join(BENCHMARK_ITEMS[1])


def test_many_edited_copies_are_scored_independently(spark):
    item = BENCHMARK_ITEMS[2]
    copies = {}
    expected = {}
    for doc_id in range(3000):
        edited_positions = set(random.Random(doc_id).sample(range(len(item)), 5))
        copies[doc_id] = [
            f"edit{doc_id}" if pos in edited_positions else word
            for pos, word in enumerate(item)
        ]
        if any(
            edited_positions.isdisjoint(range(pos, pos + 3))
            for pos in range(len(item) - 2)
        ):
            expected[doc_id] = reference_alignment_score(item, copies[doc_id]) / (
                2 * len(item)
            )
    docs_df = documents(
        spark, [(doc_id, " ".join(copy)) for doc_id, copy in copies.items()]
    )
    results = (
        find_leaks(docs_df, benchmark(spark, [(2, " ".join(item))]))
        .filter("contaminated")
        .collect()
    )
    assert len(results) == len(expected)
    assert {row.doc_id: row.leaks[0].score for row in results} == expected


def test_distinguishes_items_with_common_prefix_across_benchmark_shards(
    spark, monkeypatch
):
    monkeypatch.setattr("lotflow.llm.decontamination._PART_WORDS", 1500)
    items = [
        (item_id, f"Which of the following {generate_prose(item_id, 36)}")
        for item_id in range(100)
    ]
    clean = [
        (doc_id, f"Which of the following {generate_prose(doc_id, 36)}")
        for doc_id in range(100, 200)
    ]
    results = find_leaks(
        documents(spark, items + clean), benchmark(spark, items)
    ).collect()
    assert sorted(
        (row.doc_id, leak.item_id) for row in results for leak in row.leaks
    ) == [(i, i) for i in range(100)]


@pytest.mark.parametrize(("shared", "own"), [(22, 16), (9, 7), (22, 3), (300, 40)])
def test_flags_question_but_not_shared_instruction_or_stem(spark, shared, own):
    stem = [f"stem{pos}" for pos in range(shared)]
    items = {
        item_id: stem + [f"q{item_id}x{pos}" for pos in range(own)]
        for item_id in range(200)
    }
    texts = {
        doc_id: words(doc_id, 20) + stem + words(-doc_id, 20)
        for doc_id in range(1000, 1050)
    }
    texts |= {1: items[1], 2: items[2][shared:], 3: items[3][: shared + 2]}
    assert get_leak_scores(spark, texts, items) == {(1, 1): 1} | (
        {(2, 2): 1} if own >= 8 else {}
    )


def test_high_frequency_phrase_does_not_seed_alignment(spark, monkeypatch):
    def fail_on_seed_hit(*_):
        raise AssertionError("a seed was hit")

    phrase = "which of the following".split()
    items = {item_id: [*phrase, f"q{item_id}"] for item_id in range(2000)}
    monkeypatch.setattr(decontamination._Index, "_hopeful", fail_on_seed_hit)
    assert (
        get_leak_scores(
            spark, {doc_id: phrase + words(doc_id, 30) for doc_id in range(200)}, items
        )
        == {}
    )


def test_question_repeated_under_many_instructions_retains_seeds(spark):
    def make_passage(prefix):
        return [f"{prefix}x{pos}" for pos in range(20)]

    items = {
        100 * question
        + instruction: make_passage(f"how{instruction}")
        + make_passage(f"ask{question}")
        for question in range(50)
        for instruction in range(20)
    }
    scores = get_leak_scores(
        spark, {1: make_passage("ask7"), 2: make_passage("how7")}, items
    )
    assert scores == {(1, 700 + instruction): 1 for instruction in range(20)}


def test_leak_scores_match_all_pairs_reference(spark):
    def get_trigrams(text):
        return set(zip(text, text[1:], text[2:]))

    rng = random.Random(1)
    stem = "answer the next question in one word".split()
    items = {
        item_id: stem * (item_id % 2) + [f"q{item_id}", *words(item_id, 8 + item_id)]
        for item_id in range(30)
    }
    texts, expected = {}, {}
    for doc_id in range(120):
        edit_weights = [1 - doc_id / 200, *[doc_id / 600] * 3]
        fragments = (
            rng.choices([[word], [], ["other"], [word, "more"]], edit_weights)[0]
            for word in items[doc_id % 30]
        )
        texts[doc_id] = sum(fragments, words(1000 + doc_id, 10)) + words(
            2000 + doc_id, 10
        )
        for item_id, item in items.items():
            mask = [item_id % 2 == 0 or pos >= len(stem) for pos in range(len(item))]
            score = reference_alignment_score(item, texts[doc_id], mask)
            if score >= max(16, min(sum(mask), 40)) and get_trigrams(
                item
            ) & get_trigrams(texts[doc_id]) - get_trigrams(stem):
                expected[doc_id, item_id] = score / (2 * sum(mask))
    assert 50 < len(expected) < 110 and get_leak_scores(spark, texts, items) == expected


def test_flags_long_quotation_regardless_of_item_length(spark):
    short_item = words(7, 59)
    long_item = BENCHMARK_ITEMS[3]
    # Only the first few words are contiguous, and this copy is too long to reach the minimum normalized score.
    gapped_copy = short_item[:5] + [
        word for item_word in short_item[5:] for word in ["gap", item_word]
    ]
    gapped_copy[40:40] = ["gap"] * 20
    quotes = {
        1: short_item[10:39],
        2: long_item[100:163],
        3: long_item[118:138],
        4: gapped_copy,
        5: long_item[118:137],
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(quote)) for doc_id, quote in quotes.items()]
    )
    results = find_leaks(
        docs_df, benchmark(spark, [(1, " ".join(short_item)), (2, " ".join(long_item))])
    ).collect()
    assert {
        row.doc_id: [(leak.item_id, leak.score) for leak in row.leaks]
        for row in results
    } == {
        1: [(1, 29 / 59)],
        2: [(2, 63 / 128)],
        3: [(2, 20 / 128)],
        4: [(1, (118 - 54 - 20) / 118)],
        5: [],
    }


def test_handles_empty_benchmark_or_corpus(spark):
    assert to_multiset(
        find_leaks(documents(spark, [(1, generate_prose(1))]), benchmark(spark, [])),
        "contaminated",
    ) == {(False,): 1}
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, generate_prose(1))])
        ).collect()
        == []
    )
