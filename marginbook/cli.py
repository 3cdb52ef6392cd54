"""Command-line interface with one subcommand per job, plus ``watch`` to run a stream."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from marginbook import (
    analytics,
    audits,
    jobs,
    models,
    reports,
    steps,
    streaming,
    upkeep,
)
from marginbook.books import Books
from marginbook.errors import InputError
from marginbook.rules import STANDARD, Rules
from marginbook.session import start_session
from marginbook.sources.inputs import Csv, Location, Source, SourceFolder
from marginbook.sources.layouts import LAYOUTS
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import scratch_path, scratch_scope
from marginbook.streaming.banded import LedgerUpdater, ReportFlattener
from marginbook.streaming.flat import LineDeduplicator, DailyRevenueAggregator
from marginbook.streaming.worklists import CostWorklist, RegisterMatcher

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, reports, audits, upkeep, streaming, analytics, models, steps)
    for name in package.__all__
}

STREAMS = {
    "flatten_report": ReportFlattener,
    "sales_ledger": LedgerUpdater,
    "distinct_lines": LineDeduplicator,
    "daily_takings": DailyRevenueAggregator,
    "usd_matching": RegisterMatcher,
    "missing_costs": CostWorklist,
}

# add_argument() options for job-specific parameters, keyed by type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str | None: {},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Collection[str]: {"nargs": "+"},
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    common_params = ("spark", "source", "rules", "output")
    return [
        p
        for name, p in inspect.signature(job).parameters.items()
        if name not in common_params
    ]


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--source", help="folder that holds <input>.parquet or <input>.csv"
    )
    for flag, metavar, help_text in (
        ("--parquet", "INPUT=PATH", "read one input from Parquet"),
        ("--csv", "INPUT=PATH", "read one input from a CSV file or a folder of them"),
        ("--table", "INPUT=NAME", "read one input from the catalog"),
        ("--header", "INPUT.COLUMN=NAME", "the header name of a column of a CSV input"),
    ):
        parser.add_argument(
            flag,
            type=_parse_key_value,
            action="append",
            default=[],
            metavar=metavar,
            help=help_text,
        )
    parser.add_argument(
        "--output", help="folder for what the job writes; else nothing is kept"
    )
    parser.add_argument(
        "--rules", type=Path, help="JSON file with values for any of the rules"
    )
    parser.add_argument(
        "--year", type=int, help=f"posting year, by default {STANDARD.year}"
    )
    parser.add_argument(
        "--vat-factor", type=float, help=f"by default {STANDARD.vat_factor}"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommand help and options from job docstrings and signatures."""
    parser = argparse.ArgumentParser(
        prog="marginbook", description="Sales ledgers on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    parents = [_build_common_parser()]
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, parents=parents, help=docstring.splitlines()[0], description=docstring
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        job_parser.add_argument(
            "--save-as",
            choices=["csv", "parquet"],
            help="write the result to OUTPUT/results",
        )
        for parameter in _get_job_parameters(job):
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[get_type_hints(job)[parameter.name]]
            flag = "--" + parameter.name.replace("_", "-")
            job_parser.add_argument(flag, default=parameter.default, **kwargs)

    watch_parser = subparsers.add_parser(
        "watch", parents=parents, help="Run a stream on landing folders."
    )
    watch_parser.add_argument("stream", choices=STREAMS)
    watch_parser.add_argument(
        "--landing",
        type=_parse_key_value,
        action="append",
        required=True,
        metavar="INPUT=PATH",
    )
    watch_parser.add_argument(
        "--every", help='such as "5 minutes"; without it, catch up and stop'
    )
    return parser


def _load_rules(args: argparse.Namespace) -> Rules:
    file_config = (
        json.loads(args.rules.read_text(encoding="utf-8")) if args.rules else {}
    )
    overrides = {"year": args.year, "vat_factor": args.vat_factor}
    return Rules(
        **file_config
        | {name: value for name, value in overrides.items() if value is not None}
    )


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    headers: dict[str, dict[str, str]] = {}
    for key, header_name in args.header:
        name, _, column = key.partition(".")
        if name not in {layout.name for layout in LAYOUTS}:
            raise InputError(f"--header names the unknown input {name!r}")
        headers.setdefault(name, {})[column] = header_name
    if args.source:
        return SourceFolder(args.source, headers)
    inputs: dict[str, Location] = dict(args.parquet)
    inputs.update((name, spark.table(table)) for name, table in args.table)
    inputs.update((name, Csv(path, headers.get(name, {}))) for name, path in args.csv)
    return inputs


def _run_command(spark: SparkSession, args: argparse.Namespace, rules: Rules) -> None:
    source = _build_source(spark, args)
    if args.command == "watch":
        stream = STREAMS[args.stream](Books(spark, source, rules), args.output)
        stream.start(dict(args.landing), args.every).awaitTermination()
        return
    job = JOBS[args.command]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = args.output or scratch_path(spark, "output")
    result = job(spark, source, rules, **job_kwargs)
    if args.save_as:
        write_result = getattr(OutputFolder(spark, args.output), args.save_as)
        result = write_result(f"results/{args.command}", result)
    result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 on invalid input."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.source and (args.parquet or args.csv or args.table):
        parser.error("give either --source or the inputs one by one")
    if not args.output and (args.command == "watch" or args.save_as):
        parser.error("--output is needed to keep anything")
    try:
        rules = _load_rules(args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    try:
        with scratch_scope():
            _run_command(start_session(args.master), args, rules)
    except InputError as error:
        print(f"marginbook: {error}", file=sys.stderr)
        return 1
    return 0
