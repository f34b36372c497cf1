"""Tests for revisit resolution: response matching, outcomes and header merging. All WARC records are synthetic."""

import random
from collections import Counter

import pytest

from lotflow.llm.jobs import revisit_report
from lotflow.llm.revisits import canonical_url, parse_records, resolve_revisits
from tests.llm.samples import to_multiset, with_conflicting_columns

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def record(name, warc_type, url, minute, status, headers, payload=b"", more=""):
    block = (
        "".join(f"{line}\r\n" for line in [f"HTTP/1.1 {status}", *headers, ""]).encode()
        + payload
    )
    warc_header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: {url}\r\n{more}"
    warc_header += f"WARC-Date: 2024-03-01T00:{minute:02}:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return warc_header.encode() + block + b"\r\n\r\n"


def response(name, url, minute, *headers, status=200, payload=b"", more=""):
    return record(name, "response", url, minute, status, headers, payload, more)


def revisit(name, url, minute, *headers, more=NOT_MODIFIED_HEADER):
    return record(name, "revisit", url, minute, 304, headers, more=more)


def resolved(spark, records):
    df = parse_records(
        spark.createDataFrame(
            [(raw_record,) for raw_record in records], "record binary"
        )
    )
    return resolve_revisits(
        with_conflicting_columns(df).selectExpr(
            "*", "1 AS url", "1 AS outcome", "1 AS turn"
        )
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTP://User@Site.Example.:80?b=2&utm_source=x&a=1#top": "http://site.example/?a=1&b=2",
        "<https://site.example:443/Path>": "https://site.example/Path",
        "https://[::1]:80/?fbclid=1": "https://[::1]:80/",
        "http:///path": None,
        "no url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.selectExpr("url", canonical_url("url")).collect()) == cases


def test_normalizes_percent_encoding_and_dot_segments(spark):
    cases = dict.fromkeys(
        ["/~x", "/%7Ex", "/%7ex", "/b/../~x", "/./../~%78", "/b/%2e%2E/~x"], "/~x"
    )
    cases |= {
        "/a%2fb%": "/a%2Fb%",
        "/a/b/..": "/a/",
        "/a/.": "/a/",
        "/..": "/",
        "/a//.b/..c": "/a//.b/..c",
    }
    cases |= {"/%zz%25%34%31": "/%zz%2541", "/?b=%c3%a9&%61=/../": "/?a=/../&b=%C3%A9"}
    paths_df = spark.createDataFrame([(path,) for path in cases], "path string")
    actual = paths_df.selectExpr(
        "path", canonical_url("'http://a.test' || path")
    ).collect()
    assert dict(actual) == {
        path: f"http://a.test{normalized}" for path, normalized in cases.items()
    }


def test_report_includes_payload_size(spark):
    original = record(
        "full", "response", "http://a.test/~x", 1, 200, [LAST_MODIFIED_HEADER], b"abc"
    )
    revisit_record = record(
        "again",
        "revisit",
        "http://a.test/b/../%7ex",
        2,
        304,
        [LAST_MODIFIED_HEADER],
        more=NOT_MODIFIED_HEADER,
    )
    report_df = revisit_report(
        spark.createDataFrame([(original,), (revisit_record,)], "record binary")
    )
    assert to_multiset(report_df, "original_id", "headers", "payload_bytes") == {
        ("full", LAST_MODIFIED_HEADER, 3): 1
    }


def test_cache_validators_determine_outcome(spark):
    cases = [
        (['ETag: "a"'], ['etag: "a"'], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        (
            ['ETag: "a"', LAST_MODIFIED_HEADER],
            ['ETag: "b"', LAST_MODIFIED_HEADER],
            "validator_mismatch",
        ),
        (['ETag: "a"', LAST_MODIFIED_HEADER], [LAST_MODIFIED_HEADER], "resolved"),
        (
            [LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER.replace("01", "02")],
            "validator_mismatch",
        ),
        ([LAST_MODIFIED_HEADER], ['ETag: "a"'], "unvalidated"),
        ([], [], "unvalidated"),
    ]
    records = [
        response("full", f"http://{i}.example", 1, *old_headers)
        for i, (old_headers, *_) in enumerate(cases)
    ]
    records += [
        revisit(i, f"http://{i}.example/#x", 2, *new_headers)
        for i, (_, new_headers, _) in enumerate(cases)
    ]
    records += [
        None,
        b"",
        b"\xff\r\n\r\n",
        revisit("other", "http://0.example", 3, more=""),
        records[0],
    ]
    records += [
        revisit("odd", "nonsense", 3),
        revisit("odd", "http://0.example", 99),
        revisit("early", "http://0.example", 1),
    ]
    expected = Counter(
        (str(i), outcome, outcome == "resolved")
        for i, (*_, outcome) in enumerate(cases)
    )
    expected += {
        ("odd", "unplaced", False): 2,
        ("early", "no_earlier_response", False): 1,
    }
    actual_df = resolved(spark, records).selectExpr(
        "record_id", "outcome", "payload IS NOT NULL OR headers IS NOT NULL"
    )
    assert to_multiset(actual_df, "*") == expected


def test_merges_allowed_headers_and_preserves_full_payload(spark):
    url = "http://é.example/"
    payload = b"\r\n\r\n" + bytes(range(256)) * 8000
    old_headers = [
        'ETag: "a"',
        "Content-Length: 9",
        "Set-Cookie: a",
        "set-cookie: b",
        "Vary: x,\r\n y",
        "X-Hop: old",
    ]
    new_headers = [
        'ETag: "a"',
        "Content-Length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 1:2",
    ]
    truncated = response("cut", url, 2, *old_headers, payload=payload)[:-100]
    (row,) = resolved(
        spark,
        [
            response("full", url, 1, *old_headers, payload=payload),
            truncated,
            revisit("again", url, 3, *new_headers),
        ],
    ).collect()
    merged_headers = [
        "Content-Length: 9",
        "Vary: x, y",
        "X-Hop: old",
        'ETag: "a"',
        "SET-COOKIE: c",
        "Age: 1:2",
    ]
    assert (row.original_id, list(map(": ".join, row.headers))) == (
        "full",
        merged_headers,
    )
    assert row.payload == payload


@pytest.mark.parametrize("limit", [None, 20])
def test_matches_latest_prior_full_response_with_skewed_urls(
    spark, limit_groups, limit
):
    limit_groups(limit)
    rng = random.Random(0)
    kinds = ["full", "revisit", "revisit", "missing", "truncated"]
    visits = [
        (
            f"r{n:03}",
            f"http://{max(0, rng.randrange(-9, 20))}.example",
            rng.randrange(60),
            rng.choice(kinds),
        )
        for n in range(400)
    ]
    visits += [("first", "http://busy.example", 0, "full")]
    visits += [(f"b{n}", "http://busy.example", n % 60, "revisit") for n in range(700)]
    records, expected = [], Counter()
    for record_id, url, minute, kind in visits:
        if kind == "revisit":
            records.append(revisit(record_id, url, minute, LAST_MODIFIED_HEADER))
            prior_responses = [
                (ts, other_id)
                for other_id, other_url, ts, other_kind in visits
                if (other_url, other_kind) == (url, "full") and ts < minute
            ]
            original_id = max(prior_responses)[1] if prior_responses else None
            expected[record_id, original_id, original_id] += 1
        else:
            options = {
                "status": 404 if kind == "missing" else 200,
                "more": "WARC-Truncated: time\r\n" * (kind == "truncated"),
            }
            records.append(
                response(
                    record_id,
                    url,
                    minute,
                    LAST_MODIFIED_HEADER,
                    payload=record_id.encode(),
                    **options,
                )
            )
    assert (
        to_multiset(
            resolved(spark, records).selectExpr(
                "record_id", "original_id", "string(payload)"
            ),
            "*",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).collect() == []
