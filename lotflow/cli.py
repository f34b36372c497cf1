"""Command-line interface for the planning pipeline, its individual stages, and the built-in jobs."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from itertools import product
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

import lotflow
from lotflow.functions.csv_fields import CsvDialect
from lotflow.incremental.deliveries import Delivery, write_change_feed
from lotflow.operators.candidates import CandidateOptions
from lotflow.operators.moves import GUARDED_RULES, STANDARD_RULES
from lotflow.plans.run import TransferRun, review_sheet, store_moves
from lotflow.session import build_session
from lotflow.sources.extracts import ExtractError, ExtractPaths, FileFormat
from lotflow.sources.tables import write_table

_JOB_PACKAGES = ("incremental", "models", "plans", "reports", "sources", "streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public planning functions that require only `spark` and `data_dir` and return a DataFrame."""
    jobs = {}
    for package in (import_module(f"lotflow.{name}") for name in _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                required = [
                    param.name
                    for param in signature.parameters.values()
                    if param.default is param.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def get_job_options(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return a job's configurable parameters: those with a default value."""
    return {
        name: param
        for name, param in inspect.signature(job).parameters.items()
        if param.default is not param.empty
    }


def parse_job_options(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse `NAME=VALUE` strings into job arguments. Raises `ValueError` for an unknown option or invalid value."""
    supported_options = get_job_options(job)
    options = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in supported_options:
            raise ValueError(
                f"{job.__name__} has no option {name}; it takes {', '.join(supported_options) or 'none'}"
            )
        options[name] = _parse_value(raw_value, supported_options[name].annotation)
    return options


def _parse_value(raw_value: str, value_type: type) -> object:
    if element_types := get_args(value_type):
        return [_parse_value(part, *element_types) for part in raw_value.split(",")]
    return (
        date.fromisoformat(raw_value) if value_type is date else value_type(raw_value)
    )


def _build_parser() -> argparse.ArgumentParser:
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--input-format",
        choices=get_args(FileFormat),
        default="csv",
        help="default: csv",
    )
    format_parser.add_argument(
        "--delimiter",
        default=",",
        help="the character between CSV fields (default: a comma)",
    )
    format_parser.add_argument(
        "--escape",
        default='"',
        help="before a quote in a value: a quote (default) or a backslash",
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[format_parser])
    for extract in ExtractPaths._fields:
        input_parser.add_argument(
            f"--{extract}",
            required=True,
            help=f"file, folder or pattern of the {extract} extract",
        )
    input_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    input_parser.add_argument(
        "--lane-bonus",
        type=float,
        default=1.0,
        help="score for an active lane (default: 1)",
    )
    input_parser.add_argument(
        "--one-lane-per-pair",
        action="store_true",
        help="count overlapping lane periods once",
    )
    input_parser.add_argument(
        "--match-sku-source",
        action="store_true",
        help="keep SKU sources apart in the review sheet",
    )
    input_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a ragged record or an unreadable date or cost",
    )
    input_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep stages that finished with the same inputs",
    )
    input_parser.add_argument(
        "--single-line-records", action="store_true", help="no value holds a line break"
    )
    folder_parser = argparse.ArgumentParser(add_help=False)
    folder_parser.add_argument(
        "--folder", required=True, help="where the run's tables are stored"
    )
    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--clamp-negative", action="store_true", help="count a negative capacity as 0"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="Parquet table to replace with the result; without it, some rows are shown",
    )

    parser = argparse.ArgumentParser(prog="lotflow", description=lotflow.__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(clamp_negative=False, output=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "run",
        parents=[input_parser, folder_parser, rules_parser, output_parser],
        help="all three stages",
    )
    commands.add_parser(
        "candidates",
        parents=[input_parser, folder_parser],
        help="first stage: store the candidate tables",
    )
    commands.add_parser(
        "moves",
        parents=[folder_parser, rules_parser],
        help="second stage: plan from the stored model table",
    )
    commands.add_parser(
        "sheet",
        parents=[folder_parser, output_parser],
        help="third stage: the review sheet of the stored tables",
    )
    changes_parser = commands.add_parser(
        "changes",
        parents=[format_parser],
        help="store the change feed between two deliveries",
    )
    for snapshot, extract in product(("old", "new"), Delivery._fields):
        changes_parser.add_argument(
            f"--{snapshot}-{extract}",
            required=True,
            help=f"the {snapshot} {extract} extract",
        )
    changes_parser.add_argument(
        "--feed", required=True, help="Parquet table to replace with the changes"
    )
    commands.add_parser("jobs", help="list the ready-made jobs")
    job_parser = commands.add_parser(
        "job", parents=[output_parser], help="run a ready-made job"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="folder of the input tables, as Parquet"
    )
    job_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="for the jobs that depend on one"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option that `jobs` lists",
    )
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command == "job":
        return discover_jobs()[args.name](spark, args.data, **args.options)
    if args.command == "changes":
        old = Delivery(args.old_supply, args.old_demand)
        new = Delivery(args.new_supply, args.new_demand)
        return write_change_feed(
            spark, old, new, args.feed, args.input_format, args.dialect
        )
    if args.command == "moves":
        rules = GUARDED_RULES if args.clamp_negative else STANDARD_RULES
        return store_moves(spark, f"{args.folder}/model", f"{args.folder}/moves", rules)
    if args.command == "sheet":
        return review_sheet(spark, f"{args.folder}/analysis", f"{args.folder}/moves")
    run = TransferRun(
        spark,
        ExtractPaths(args.supply, args.demand, args.lanes),
        args.folder,
        CandidateOptions(
            args.run_date, args.lane_bonus, args.one_lane_per_pair, args.strict
        ),
        clamp_negative=args.clamp_negative,
        match_sku_source=args.match_sku_source,
        resume=args.resume,
        single_line_records=args.single_line_records,
        input_format=args.input_format,
        dialect=args.dialect,
    )
    return run.execute() if args.command == "run" else run.store_candidates()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(
                f"{name:30} {inspect.getdoc(job).splitlines()[0]}",
                *(f"[{option}]" for option in get_job_options(job)),
            )
        return
    try:
        if args.command == "job":
            settings = (
                [*args.set, f"run_date={args.run_date}"] if args.run_date else args.set
            )
            args.options = parse_job_options(discover_jobs()[args.name], settings)
        elif "delimiter" in args:
            args.dialect = CsvDialect(args.delimiter, args.escape)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lotflow").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    try:
        result = _execute(spark, args)
    except ExtractError as error:
        parser.exit(1, f"lotflow: {error}\n")
    if args.output:
        write_table(result, args.output)
    elif result is not None:
        result.show()
