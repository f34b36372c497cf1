"""Builders for small test datasets. All rows are synthetic, and malformed values are intentional."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotflow.sources.extracts import Extracts
from lotflow.sources.supply_files import REQUIRED_COLUMNS
from lotflow.sources.tables import INPUT_TABLES

RUN_DATE = date(2025, 6, 30)
RUN_START = datetime(2025, 6, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(
    name: str, rows: Iterable[Mapping], **extra_columns: str
) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in (INPUT_TABLES[name] | extra_columns).items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        extra_columns = {"lot_remark": "string"} if name == "supply_lots" else {}
        pq.write_table(
            make_arrow_table(name, rows.get(name, []), **extra_columns),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def lot(
    branch, number="L1", units=10, limit=100.0, days=100, score=1.0, **other
) -> dict:
    """Build a supply row for SKU (100, 'X')."""
    return {
        "sku_number": 100,
        "sku_source": "X",
        "branch_code": branch,
        "lot_number": number,
        "inventory_location_code": "P1",
        "unit_cost_pmar_amount": "2.5",
        "days_to_dnsa": None if days is None else str(days),
        "net_available_after_unallocated_so": None if units is None else str(units),
        "candidate_score": score,
        "max_available_to_move": limit,
    } | other


def need(branch, units=100.0, score=1.0, **other) -> dict:
    """Build a demand row for SKU (100, 'X')."""
    position_key = {"sku_number": 100, "sku_source": "X", "branch_code": branch}
    return (
        position_key
        | {"candidate_score": score, "max_available_to_receive": units}
        | other
    )


def lane(from_branch, to_branch, first="2025-01-01", end=None) -> dict:
    """Build a lane row that is effective on the run date by default."""
    return {
        "from_branch": from_branch,
        "to_branch": to_branch,
        "effective_from": first,
        "effective_thru": end,
    }


def make_extracts(
    spark: SparkSession, lots: Iterable, demand: Iterable, lanes: Iterable = ()
) -> Extracts:
    """Build the supply, demand and lane extracts from rows."""
    return Extracts(
        table(spark, "supply_lots", lots),
        table(spark, "branch_demand", demand),
        table(spark, "supply_lanes", lanes),
    )


class _EdgeCaseGenerator(random.Random):
    """Samples low-cardinality values so that keys, scores and timestamps collide, and mixes in edge cases."""

    def mostly(self, common_values: Iterable, *edge_cases):
        return (
            self.choice(edge_cases)
            if self.random() < 0.12
            else self.choice(list(common_values))
        )

    def branch(self):
        return self.mostly(
            ["DC1A", "DC2A", "0145", "0216", "145", "É,1"], " 0145", "dc1a", "", None
        )

    def amount(self):
        return self.mostly([0.0, 2.25, 5.0, 10.0, 30.0, 80.0], -5.0, None, math.nan)

    def number_text(self, *common_values: str):
        return self.mostly(
            common_values,
            "-3",
            " 12 ",
            "\t7E+00",
            ".5",
            "1,200",
            "30d",
            "5f",
            "1_000",
            "NaN",
            "",
            None,
        )

    def date_text(self):
        dates = [
            "2024-08-01",
            "2025-03-01",
            "2025-06-29",
            "2025-06-30",
            "2025-07-01",
            "2025-08-15",
            "2025-12-31",
        ]
        return self.mostly(
            dates,
            " 2025-06-30 ",
            "2025-07-01T08:00",
            "2025-02-30",
            "3/14/2025",
            "2025",
            "TBD",
            None,
        )

    def position(self) -> dict:
        return {
            "sku_number": self.mostly([1, 1, 1, 2, 3, 4, 5], 2**53 + 1, -7, None),
            "sku_source": self.mostly("XXY", "x", None),
            "branch_code": self.branch(),
        }

    def lot_key(self) -> dict:
        return self.position() | {
            "lot_number": self.mostly(
                ["L1", "L2"], 'L"3,', "two\r\nlines", "😀", "ｚ", "", None
            ),
            "inventory_location_code": self.mostly(
                ["P1", "P1", "P2"], "back\\", " P1", None
            ),
        }

    def attributes(self, name: str) -> dict:
        generators = {
            "double": self.amount,
            "int": lambda: self.mostly([0, 1], None),
            "string": lambda: self.mostly(["00110", "00240"], "", ' "a",\nb\\ ', None),
            "date": lambda: self.mostly([date(2026, 1, 31)], None),
        }
        return {
            column: generators[dtype]()
            for column, dtype in INPUT_TABLES[name].items()
            if dtype in generators
        }

    def score(self):
        return self.mostly([1.0, 2.0, 2.5, 3.0], -4.0, None, math.nan)

    def supply_row(self, _) -> dict:
        return (self.attributes("supply_lots") | self.lot_key()) | {
            "unit_cost_pmar_amount": self.number_text(
                "2.5", "3", "3.25", "4", "400", "0.125"
            ),
            "days_to_dnsa": self.number_text("0", "89", "90", "365", "-1", "inf"),
            "net_available_after_unallocated_so": self.number_text(
                "1", "4", "6.5", "20"
            ),
            "candidate_score": self.score(),
            "lot_remark": self.mostly([None], '3/4" \n é,\\', "long " * 2000),
        }

    def demand_row(self, _) -> dict:
        return (
            self.attributes("branch_demand")
            | self.position()
            | {"candidate_score": self.score()}
        )

    def lane_row(self, _) -> dict:
        endpoints = [
            self.mostly([self.branch()], "\tDC1A", "0216 ", "REMOTE") for _ in range(2)
        ]
        return lane(
            *endpoints,
            self.date_text(),
            self.choice([None, self.date_text(), self.date_text()]),
        )

    def change(self, name: str, key: dict, number: int) -> dict:
        return (self.attributes(name) | key) | {
            "change_id": number,
            "changed_at": RUN_START
            + timedelta(hours=3 * self.randrange(12), microseconds=self.mostly([0], 1)),
            "received_at": RUN_START + timedelta(hours=number),
            "change_type": self.choice(
                ["upsert", "upsert", "upsert", "delete", "correction"]
            ),
        }

    def transaction(self, number: int) -> dict:
        used_at = RUN_START - timedelta(
            weeks=self.randrange(-1, 60), microseconds=self.mostly([0], 1)
        )
        timestamps = {
            "used_at": used_at,
            "received_at": RUN_START + timedelta(hours=number),
        }
        return (
            self.position() | timestamps | {"txn_id": number, "quantity": self.amount()}
        )

    def order(self, number: int) -> dict:
        shipped_at = RUN_START - timedelta(weeks=self.randrange(1, 40))
        branches = ["DC1A", "DC2A", "0145", " 0145"]
        return self.attributes("transfer_orders") | {
            "order_id": 500 + 3 * number,
            "run_date": shipped_at.date(),
            "sku_number": self.choice([1, 1, 2]),
            "sku_source": self.choice("XXY"),
            "source_branch": self.choice(branches),
            "destination_branch": self.choice(branches),
            "lot_number": self.mostly(["L1", "L2"], None),
            "ordered_qty": self.mostly([0.5, 3.0, 8.0], -1.0, math.nan),
            "decision": self.choice(
                ["accepted", "accepted", "rejected", "Accepted", None]
            ),
            "shipped_at": self.mostly([shipped_at], None),
            "delivered_at": self.mostly(
                [shipped_at + timedelta(weeks=weeks) for weeks in (-1, 0, 1, 1, 2)],
                None,
            ),
        }

    def file_lines(self, file_id: int) -> list[dict]:
        columns = self.sample([*REQUIRED_COLUMNS, "note"], len(REQUIRED_COLUMNS) + 1)
        columns = self.mostly(
            [columns],
            columns[2:],
            [*columns, "lot_number"],
            [*columns, "Lot Number "],
            [*columns, ""],
        )
        format_header = self.choice(
            [str, str.upper, lambda name: '"' + name.replace("_", " ").title() + '"']
        )
        lines = [
            self.mostly(
                [",".join(map(format_header, columns))], "", '"sku_number,sku_source'
            )
        ]
        for _ in range(self.randrange(12)):
            values = self.lot_key() | {"dnsa_date": self.date_text()}
            cells = [
                str(values.get(name, self.number_text("4", "2.5")) or "").replace(
                    "\r\n", ""
                )
                for name in columns
            ]
            line = ",".join(self._field(cell) for cell in cells)
            lines.append(
                self.mostly(
                    [line], "", line + ",", line[:9], '"open,' + line, '"a"b' + line
                )
            )
        numbered_lines = enumerate(lines, start=self.mostly([1], 2))
        return [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]

    def _field(self, text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or self.random() < 0.2
            else text
        )

    def with_repeats(self, make_row, count: int) -> list[dict]:
        rows = [make_row(i) for i in range(count)]
        rows += self.choices(rows, k=count // 8)
        self.shuffle(rows)
        return rows


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write input tables containing ties, duplicates, conflicting values, nulls, NaNs and boundary timestamps."""
    gen = _EdgeCaseGenerator(seed)
    return write_tables(
        data_dir,
        supply_lots=gen.with_repeats(gen.supply_row, 260),
        branch_demand=gen.with_repeats(gen.demand_row, 70),
        supply_lanes=gen.with_repeats(gen.lane_row, 70),
        supply_file_lines=[
            line for file_id in range(30) for line in gen.file_lines(file_id)
        ],
        supply_changes=gen.with_repeats(
            lambda change_id: gen.change("supply_changes", gen.lot_key(), change_id),
            200,
        ),
        demand_changes=gen.with_repeats(
            lambda change_id: gen.change("demand_changes", gen.position(), change_id),
            200,
        ),
        usage_transactions=gen.with_repeats(gen.transaction, 500),
        transfer_orders=[gen.order(i) for i in range(160)],
    )
