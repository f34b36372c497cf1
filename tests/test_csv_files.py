"""Test that CSV results are independent of input splits. All malformed input here is synthetic."""

import csv
import gzip
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from lotflow.session import with_settings
from lotflow.sources import files
from lotflow.sources.extracts import read_csv

VALUES = [
    None,
    "plain",
    " a,b ",
    "l1\r\nl2",
    "l1\nl2\n",
    "\r",
    'say "x"\n"y"',
    '"',
    ",\n,",
    "é😀\0",
    "A,B\r\nA,B",
]


def with_split_size(spark, size, rows_per_batch=10_000):
    settings = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": "0",
    }
    return with_settings(
        spark,
        settings
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)},
    )


def to_multiset(df):
    return Counter(map(tuple, df.collect()))


def reference_parse_csv(text):
    """Parse CSV text sequentially, character by character, as a reference implementation."""

    def is_field_end(pos):
        return text.startswith((",", "\n", "\r\n"), pos)

    text, pos, fields = text + "\n", 0, []
    while pos < len(text):
        end = pos + 1
        while (
            text[pos] == '"'
            and end < len(text)
            and (text[end] != '"' or text[end + 1] == '"')
        ):
            end += 2 if text[end] == '"' else 1
        if text[pos] == '"' and is_field_end(end + 1):
            fields.append(text[pos + 1 : end].replace('""', '"'))
            end += 1
        else:
            end = next(filter(is_field_end, range(pos, len(text))))
            fields.append(text[pos:end] or None)
        pos = end + (2 if text[end] == "\r" else 1)
        if text[end] != ",":
            yield from [fields] if fields != [None] else []
            fields = []


def reference_parse_escaped_csv(text, delimiter):
    """Parse CSV text with backslash-escaped quotes and backslashes, as a reference implementation."""

    def is_field_end(pos):
        return text.startswith((delimiter, "\n", "\r\n"), pos)

    text, pos, fields = text + "\n", 0, []
    while pos < len(text):
        end, value = pos + 1, ""
        while text[pos] == '"' and end < len(text) and text[end] != '"':
            end += 2 if text[end : end + 2] in ('\\"', "\\\\") else 1
            value += text[end - 1]
        is_quoted = text[pos] == '"' and is_field_end(end + 1)
        end = (
            end + 1 if is_quoted else next(filter(is_field_end, range(pos, len(text))))
        )
        fields.append(value if is_quoted else text[pos:end] or None)
        pos = end + (2 if text[end] == "\r" else 1)
        if text[end] != delimiter:
            yield from [fields] if fields != [None] else []
            fields = []


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_values_are_unchanged_at_any_split_size(spark, tmp_path, line_end):
    rows = [(str(i), VALUES[i % len(VALUES)], VALUES[i % 7]) for i in range(300)]
    rows[100] = ("100", "a value that spans several parts\r\n" * 100, "")
    with (tmp_path / "lots.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NOTNULL).writerows(
            [("A", "B\n1", "C"), *rows]
        )
    for size in ("1000", "128m"):
        df = read_csv(with_split_size(spark, size), str(tmp_path))
        assert df.columns == ["A", "B\n1", "C"] and to_multiset(df) == Counter(rows)


@pytest.mark.parametrize(("size", "rows_per_batch"), [("61", 2), ("128m", 7)])
def test_random_quoting_matches_reference_parser(spark, tmp_path, size, rows_per_batch):
    rng, expected = random.Random(0), Counter()
    for i, quote_weight in enumerate([1, 2, 4, 8, 16]):
        tokens = rng.choices(
            ['"', '"\n', ",", "\n", "\r\n", "\r", "ab"],
            [quote_weight, quote_weight / 2, 10, 8, 3, 1, 12],
            k=600,
        )
        text = "\r\n\na,b,c\n" + "".join(tokens)
        (tmp_path / f"{i}.csv").write_text(text, newline="")
        expected.update(
            (*fields, None, None)[:3] for fields in list(reference_parse_csv(text))[1:]
        )
    assert (
        to_multiset(
            read_csv(with_split_size(spark, size, rows_per_batch), str(tmp_path))
        )
        == expected
    )


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_invalid_utf8_byte_does_not_corrupt_adjacent_characters(
    spark, tmp_path, line_end
):
    lines = ["a,b", "1,café", "2,cafés", "é,5", '"é",6', ""]
    (tmp_path / "lots.csv").write_bytes(
        line_end.join(line.encode("latin-1") for line in lines)
    )
    expected = [
        ("1", "caf\ufffd"),
        ("2", "caf\ufffds"),
        ("\ufffd", "5"),
        ("\ufffd", "6"),
    ]
    assert to_multiset(read_csv(spark, str(tmp_path))) == Counter(expected)


@pytest.mark.parametrize(
    "ragged",
    ["1", "1,2,3", '1,"' + "line\n" * 50 + '",3'],
    ids=["short", "long", "over borders"],
)
def test_ragged_record_fails_only_in_strict_mode(spark, tmp_path, ragged):
    (tmp_path / "lots.csv").write_text(f"a,b\n1,\n\n{ragged}\n")
    assert read_csv(with_split_size(spark, "100"), str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="doesn't have 2 fields: 1"):
        read_csv(with_split_size(spark, "100"), str(tmp_path), strict=True)


def test_file_with_stray_quotes_is_read_in_parallel_without_data_loss(spark, tmp_path):
    edge_cases = {
        '1,5" pipe,x': '5" pipe',
        '1,"never closed,x': '"never closed',
        '1,"5" pipe,x': '"5" pipe',
    }
    edge_cases['1,"a\nb",x'] = "a\nb"
    (tmp_path / "lots.csv").write_text(
        "a,b,c\n" + "".join(f"{line}\n" + "2,plain,y\n" * 1000 for line in edge_cases)
    )
    df = read_csv(with_split_size(spark, "4k"), str(tmp_path))
    assert to_multiset(df) == {
        ("1", value, "x"): 1 for value in edge_cases.values()
    } | {("2", "plain", "y"): 4000}
    assert max(to_multiset(df.selectExpr("input_file_name()")).values()) <= 410


def test_compressed_empty_and_split_files_are_read_together(spark, tmp_path):
    text = '"a\nlong\nname",B\n' + '1,"x\ny"\n' * 5
    (tmp_path / "plain.csv").write_text(text)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(text.replace("B", "b").encode())
    )
    (tmp_path / "empty.csv").touch()
    assert to_multiset(read_csv(with_split_size(spark, "6"), str(tmp_path))) == {
        ("1", "x\ny"): 10
    }


@pytest.mark.parametrize(
    ("header", "names"),
    [
        ('"5" pipe,b', ['"5" pipe', "b"]),
        ('a,"never closed', ["a", '"never closed']),
        ("\r\n" * 500 + "a,b", ["a", "b"]),
        ('"' + "line\n" * 500 + '","say ""b"""', ["line\n" * 500, 'say "b"']),
        ("é" * 150_000 + ",b", ["é" * 150_000, "b"]),
    ],
    ids=["stray quotes", "open quote", "blank lines", "many lines", "long"],
)
def test_header_uses_same_parsing_rules_as_records(spark, tmp_path, header, names):
    (tmp_path / "lots 100%.csv").write_text(f"{header}\n1,2\n3,4", newline="")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == names and to_multiset(df) == {("1", "2"): 1, ("3", "4"): 1}


@pytest.mark.parametrize(
    ("text", "names"), [("", []), ("\n\r\n", []), ("a,b", ["a", "b"])]
)
def test_file_without_records_returns_empty_dataframe(spark, tmp_path, text, names):
    (tmp_path / "lots.csv").write_text(text, newline="")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == names and df.count() == 0


def test_header_mismatch_between_files_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="doesn't have the columns"):
        read_csv(spark, str(tmp_path))


def test_types_are_inferred_from_every_row(spark, tmp_path):
    typical_line = "0145,1,1,1,true,2025-06-30,1,\n"
    last_line = f"7,{2**40},{10**20},NaN,FALSE,,30d,\n"
    (tmp_path / "lots.csv").write_text(
        "a,b,c,d,e,f,f,\n" + typical_line * 500 + last_line
    )
    df = read_csv(with_split_size(spark, "4k"), str(tmp_path), infer_types=True)
    assert df.columns == ["a", "b", "c", "d", "e", "f5", "f6", "_c7"]
    expected_types = [
        "int",
        "bigint",
        "decimal(38,0)",
        "double",
        "boolean",
        "date",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert to_multiset(df.filter("e")) == {
        (145, 1, Decimal(1), 1.0, True, date(2025, 6, 30), "1", None): 500
    }
