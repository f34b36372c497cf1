"""Tests for URL parsing, rule matching, word segmentation and scoring. All URLs are synthetic."""

import math
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotflow.llm.jobs import URL_RULES, url_verdicts
from lotflow.llm.urls import (
    BLOCKED_WORDS,
    Unigrams,
    count_words,
    fit_url_model,
    classify_urls,
    find_best_segmentation,
)
from tests.llm.samples import to_multiset, with_conflicting_columns

COSTS = {"a": 3.0, "ab": 2.5, "ba": 4.0, "abb": 6.5, "bb": 1.0}
UNKNOWN_COST = 5.0
TOPICS = "garden river music paper stone cloud".split()
LONG_WORD = "donaudampfschifffahrtskapitaen"


def reference_url_parts(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule and best_rule[2],
    )


def split_cost(split):
    return sum(
        min(COSTS.get(word, math.inf), UNKNOWN_COST + len(word) * math.log(10))
        for word in split
    )


def run_url_classification(spark, urls, rules=(), labelled=()):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(url, "x", "x") for url in urls], "url string, host string, address string"
        )
    )
    vocabulary = [
        *TOPICS,
        LONG_WORD,
        *"bonus spins roads cross example education w in".split(),
    ]
    counts_df = spark.createDataFrame(
        [(word, 1000) for word in vocabulary], "word string, count bigint"
    )
    train_df = with_conflicting_columns(
        spark.createDataFrame(list(labelled), "url string, is_blocked boolean")
    )
    model = fit_url_model(train_df, Unigrams.of(counts_df))
    return classify_urls(
        pages_df,
        spark.createDataFrame(list(rules), "host string, path string, verdict string"),
        model,
    )


def reference_naive_bayes(examples, tokens):
    class_counts = [
        Counter(
            token
            for features, label in examples
            if label == target
            for token in features
        )
        for target in (False, True)
    ]
    vocabulary = set(class_counts[0] + class_counts[1])
    allow_score, block_score = (
        (sum(label == target for _, label in examples) + 1)
        * math.prod(
            (counts[token] + 1) / (counts.total() + len(vocabulary))
            for token in tokens
            if token in vocabulary
        )
        for target, counts in enumerate(class_counts)
    )
    return block_score / (allow_score + block_score)


@given(st.text("abc", min_size=1, max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(text):
    arcs = [
        (i + len(word), i, cost)
        for word, cost in COSTS.items()
        for i in range(9)
        if text.startswith(word, i)
    ]
    actual = find_best_segmentation(text, arcs, UNKNOWN_COST)
    candidates = (
        "".join(map(str.__add__, text, separators)).split()
        for separators in product(["", " "], repeat=len(text))
    )
    assert "".join(actual) == text and split_cost(actual) == pytest.approx(
        min(map(split_cost, candidates))
    )


def test_counts_only_alphabetic_words(spark):
    texts_df = spark.createDataFrame(
        [("The, the\n(Été) www.site.example a1",), (None,)], "text string"
    )
    assert dict(count_words(texts_df).collect()) == {"the": 2, "été": 1}


def test_url_parts_and_rules_match_reference(spark, tmp_path):
    hosts = [
        "org",
        "Example.ORG",
        "a.b.example.org",
        "myexample.org",
        "x.com",
        "x.com:80",
        "xcom",
        "É.net",
        "",
        "a.org.",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/",
        "/en/12?x",
        "/fr/a#b",
        "/de/",
        "?/de/",
        "#/es/",
        "/de/\n://x.org/",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "example.org/es/",
        "://org/",
        urls[0],
        "http://" + "ab" * 10_000 + ".org/" + "word/" * 5_000,
    ]
    pages_df = spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(urls)],
        "page_id bigint, url string, html string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    rows = url_verdicts(spark, str(tmp_path)).collect()
    assert {row.verdict for row in rows} == {"allow", "block"}
    actual = Counter(
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    )
    assert actual == Counter(
        (page_id, *reference_url_parts(url)) for page_id, url in enumerate(urls)
    )


def test_scores_match_reference_naive_bayes_and_outperform_blocklist_on_unseen_hosts(
    spark,
):
    sites = {}
    for first, second in product(
        TOPICS, [*TOPICS, "casino", "poker", "bonus", "spins"]
    ):
        for path in ("river", "adult-education" if second in TOPICS else "music"):
            tokens = [
                first,
                second,
                "example",
                *(f"/{word}" for word in path.split("-")),
            ]
            sites[f"http://{first}{second}.example/{path}"] = (
                tokens,
                second not in TOPICS,
            )
    test_urls = [url for url, (tokens, _) in sites.items() if tokens[0] in TOPICS[:2]]
    train_urls = [url for url in sites if url not in test_urls]
    labelled = [(url, sites[url][1]) for url in train_urls * 2] + [
        (None, True),
        (test_urls[0], None),
    ]
    rows = run_url_classification(spark, test_urls, labelled=labelled).collect()
    for row in rows:
        assert (row.tokens, row.verdict == "block") == sites[row.url]
        assert row.block_score == pytest.approx(
            reference_naive_bayes([sites[url] for url in train_urls], row.tokens)
        )
    blocklist_correct = [
        any(word in url for word in BLOCKED_WORDS) == sites[url][1] for url in test_urls
    ]
    assert len(rows) == 40 and sum(blocklist_correct) <= 20


def test_segments_words_of_any_length_and_rules_take_precedence(spark):
    expected = {
        f"http://{LONG_WORD}{LONG_WORD}river.example/%63asino": [
            LONG_WORD,
            LONG_WORD,
            "river",
            "example",
            "/casino",
        ],
        f"http://{LONG_WORD[:-1]}x.crossroads/": [
            f"{LONG_WORD[:-1]}x",
            "cross",
            "roads",
        ],
        "http://casino-win.casino.test/": ["casino", "win", "casino", "test"],
        "http://garden.test/river": ["garden", "test", "/river"],
        "http://10.0.0.1/": [],
        None: [],
    }
    rules = [
        ("test", "/", "allow"),
        ("test", "/", "block"),
        ("casino.test", None, "allow"),
        (None, "/", "block"),
    ]
    rows_by_url = {
        row.url: row for row in run_url_classification(spark, expected, rules).collect()
    }
    assert {url: row.tokens for url, row in rows_by_url.items()} == expected
    assert [url for url, row in rows_by_url.items() if row.verdict == "block"] == [
        "http://garden.test/river"
    ]
    assert (
        rows_by_url[None].host,
        rows_by_url[None].address,
        rows_by_url[None].block_score,
    ) == ("", "x", 0)


def test_empty_input_returns_no_rows(spark):
    assert to_multiset(run_url_classification(spark, []), "verdict") == {}
