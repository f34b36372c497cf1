"""Tests for the pipeline from CSV files to output tables: formats, reruns, restarts and the CLI."""

import csv
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from lotflow import cli
from lotflow.plans.pick_lists import export_pick_lists, build_pick_lines
from lotflow.plans.standard import compute_guarded_moves
from lotflow.sources.extracts import export_extract, read_csv
from lotflow.sources.tables import build_column_catalog, read_table, write_table
from tests.samples import RUN_DATE, make_extracts, lot, need


def write_csv(
    path: Path, columns, rows, format_header=lambda name: name.replace("_", " ").title()
) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                map(format_header, columns),
                *([row.get(name) for name in columns] for row in rows),
            ]
        )
    return str(path)


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " 007 ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    texts += ["#", "é😀", "a,\0b", "x" * 50_000]
    rows = [(text, index) for index, text in enumerate(texts)]
    path = export_extract(
        spark.createDataFrame(rows, "lot_remark string, place int"),
        str(tmp_path / "csv"),
    )
    result_df = read_csv(spark, path)
    assert [row.column_name for row in build_column_catalog(result_df).collect()] == [
        "Lot Remark",
        "Place",
    ]
    assert {(text, int(index)) for text, index in result_df.collect()} == set(rows)


def test_csv_with_single_line_records_is_split_into_partitions(spark, tmp_path):
    path = write_csv(
        tmp_path / "big.csv",
        ["lot_number"],
        [{"lot_number": f"L,{number}"} for number in range(5000)],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    partitioned_df = read_csv(session, path, single_line_records=True)
    assert partitioned_df.rdd.getNumPartitions() > 1
    assert sorted(partitioned_df.collect()) == sorted(read_csv(session, path).collect())


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    return session


def test_csv_with_multiline_records_is_split_into_partitions(
    spark, small_splits, tmp_path
):
    remarks = [
        None,
        "plain",
        " a,b ",
        'say "x"\n"y"',
        "\n\n",
        "back\\",
        '"',
        "é😀\0",
        "#",
        "Lot,Remark\nLot,Remark",
    ]
    rows = [
        {"lot": str(number), "remark": remarks[number % 10]} for number in range(2000)
    ]
    rows[700]["remark"] = "a value that spans several parts\n" * 500
    path = write_csv(tmp_path / "big.csv", ["lot", "remark"], rows)
    with open(path, "a") as file:
        file.write('\nempty,""\nshort')
    partitioned_df = read_csv(small_splits, path)
    expected = [*(tuple(row.values()) for row in rows), ("empty", ""), ("short", None)]
    assert partitioned_df.inputFiles()[0].endswith(
        ".parquet"
    ) and partitioned_df.columns == ["Lot", "Remark"]
    assert (
        sorted(map(tuple, partitioned_df.collect()))
        == sorted(map(tuple, read_csv(spark, path).collect()))
        == sorted(expected)
    )


@pytest.mark.parametrize("strays", [1, 2])
def test_unescaped_quotes_do_not_merge_records(small_splits, tmp_path, strays):
    (tmp_path / "big.csv").write_text(
        "lot,remark\n" + ('1,5" pipe\n' + "2,plain\n" * 900) * strays
    )
    assert read_csv(small_splits, str(tmp_path)).count() == 901 * strays


def test_write_table_refuses_to_overwrite_non_table_path(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert notes.read_text() == "keep me"


def test_write_table_overwrites_partitioned_table_without_success_marker(
    spark, tmp_path
):
    writer = (
        spark.range(2)
        .selectExpr("id", "id AS branch")
        .write.partitionBy("branch")
        .mode("append")
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        str(tmp_path)
    )
    assert not (tmp_path / "_SUCCESS").exists()
    assert write_table(spark.range(5), str(tmp_path)).count() == 5


def test_pick_lists_are_sorted_and_overwrite_previous_export(spark, tmp_path):
    def export(senders):
        lots = [
            lot(sender, f"L{number:02}", units=1)
            for sender in senders
            for number in range(12)
        ]
        moves = compute_guarded_moves(
            make_extracts(spark, lots, [need("Y", 11.0), need("Z")]),
            RUN_DATE,
            "unit_cost_pmar_amount",
        )
        return export_pick_lists(build_pick_lines(moves), str(tmp_path / "lists"))

    assert {
        row.source_branch for row in export(["0145", " 0145", "145"]).collect()
    } == {"0145", " 0145", "145"}
    assert len(list(tmp_path.glob("lists/branch=*"))) == 3
    export(["A"])
    assert [folder.name for folder in tmp_path.glob("lists/branch=*")] == ["branch=A"]
    lines = [
        line
        for file in sorted(list_data_files(tmp_path))
        for line in csv.DictReader(file.read_text().splitlines())
    ]
    expected = [*(("Y", number) for number in range(1, 12)), ("Z", 1)]
    assert [
        (line["destination_branch"], int(line["line_no"])) for line in lines
    ] == expected


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "plan_moves_guarded" in capsys.readouterr().out
    cli.main(
        [
            "job",
            "active_lanes",
            "--data",
            small_dir,
            "--run-date",
            "1990-01-01",
            "--output",
            str(tmp_path),
        ]
    )
    assert read_table(spark, str(tmp_path)).isEmpty()


def test_cli_parses_every_job_option_default_from_string():
    for job in cli.discover_jobs().values():
        for name, option in cli.get_job_options(job).items():
            values = (
                list(option.default)
                if isinstance(option.default, tuple)
                else [option.default]
            )
            assert cli.parse_job_options(job, [f"{name}={','.join(map(str, values))}"])[
                name
            ] in (values, values[0])


def test_cli_rejects_unknown_job_option_and_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "plan_minimum_move", "--data", "unread", "--set", "least=3"])
    assert "has no option least; it takes run_date, minimum" in capsys.readouterr().err
