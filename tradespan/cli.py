"""Derive open and closed periods for shops from their activity logs."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradespan.functions.dates import DateRange
from tradespan.jobs import JOBS
from tradespan.plans.loading import csv_loads, full_run
from tradespan.plans.maintenance.refresh import backfill
from tradespan.rules import MIN_GAP_DAYS, PREVIEW_ROWS
from tradespan.sources import csv_feed
from tradespan.sources.csv_feed import STANDARD_LAYOUT, CsvLayout
from tradespan.sources.inputs import read_activity, stream_table
from tradespan.sources.stored import read_stored
from tradespan.streaming import csv_ingest, dimension, lateness, receipts
from tradespan.workspace import Scratch

# Maps each stream name to its job and input table. None means the input is CSV files.
_STREAMS = {
    "csv": (csv_ingest.ingest_files, None),
    "dimension": (dimension.maintain_dimension, "shop_activity"),
    "lateness": (lateness.watch_lateness, "shop_activity"),
    "daily": (receipts.maintain_daily_activity, "till_receipts"),
    "sessions": (receipts.maintain_sessions, "till_receipts"),
    "flagged": (receipts.flag_receipts_while_closed, "till_receipts"),
}

_PATH_ARG_HELP = {
    "files": "a CSV file, or a folder of them",
    "source": "a folder of <table>.parquet, or catalog:<schema>",
    "landing": "the folder to watch",
    "output": "the folder for the resulting tables",
}

# argparse settings for a job's keyword-only parameters, keyed by type annotation.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    str: {"metavar": "TEXT"},
    str | None: {"metavar": "TEXT"},
    Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "DAY"},
    DateRange: {"type": DateRange.parse, "metavar": "FIRST..LAST"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The Spark master and all other settings come from ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("tradespan")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    with Scratch(spark):
        args.command(spark, args, {name: getattr(args, name) for name in args.options})


def _handle_run(
    spark: SparkSession, args: argparse.Namespace, options: dict[str, Any]
) -> None:
    _show_outputs(full_run.run(spark, args.files, args.output, **options))
    _show_rejections(read_stored(spark, f"{args.output}/rejected_lines"))


def _handle_run_on_table(
    spark: SparkSession, args: argparse.Namespace, options: dict[str, Any]
) -> None:
    _show_outputs(full_run.run_on_table(spark, args.source, args.output, **options))


def _load(
    spark: SparkSession, args: argparse.Namespace, _options: dict[str, Any]
) -> None:
    layout = CsvLayout(args.headers, args.date_patterns)
    with csv_feed.parsed_files(
        csv_feed.read_files(spark, args.files), layout
    ) as parsed:
        _show_rejections(csv_loads.quarantine(parsed, args.output))
        if args.strict:
            csv_loads.load_strictly(parsed, args.output).filter("NOT accepted").show(
                PREVIEW_ROWS, truncate=False
            )
        else:
            csv_loads.load_leniently(parsed, args.output)


def _handle_backfill(
    spark: SparkSession, args: argparse.Namespace, _options: dict[str, Any]
) -> None:
    backfill(read_activity(spark, args.source), args.output, args.min_gap_days)


def _handle_job(
    spark: SparkSession, args: argparse.Namespace, options: dict[str, Any]
) -> None:
    result_df = JOBS[args.name](spark, args.source, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(PREVIEW_ROWS, truncate=60)


def _handle_stream(
    spark: SparkSession, args: argparse.Namespace, options: dict[str, Any]
) -> None:
    start_query, table = _STREAMS[args.name]
    if table is None:
        stream_df = csv_feed.stream_files(spark, args.landing, args.max_files)
    else:
        stream_df = stream_table(spark, args.landing, table, args.max_files)
    start_query(stream_df, args.output, **options).awaitTermination()


def _show_outputs(outputs: full_run.RunOutputs) -> None:
    for df in (outputs.preview, outputs.shops_that_closed, outputs.open_shops):
        df.show(PREVIEW_ROWS)


def _show_rejections(rejected_df: DataFrame) -> None:
    rejected_df.groupBy("reason").count().toDF("reason", "rejected_lines").show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradespan", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    _add_path_args(
        _add_command(subparsers, "run", full_run.run, _handle_run), "files", "output"
    )
    _add_path_args(
        _add_command(
            subparsers, "run-table", full_run.run_on_table, _handle_run_on_table
        ),
        "source",
        "output",
    )

    load_parser = subparsers.add_parser(
        "load", help="Load new and changed CSV files, and quarantine their bad lines."
    )
    _add_path_args(load_parser, "files", "output")
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse every file that has an invalid line",
    )
    load_parser.add_argument(
        "--headers",
        nargs=3,
        metavar=("SHOP", "DATE", "COUNT"),
        default=STANDARD_LAYOUT.headers,
    )
    load_parser.add_argument(
        "--date-patterns",
        nargs="+",
        metavar="TEXT",
        default=STANDARD_LAYOUT.date_patterns,
    )
    load_parser.set_defaults(command=_load, options=[])

    backfill_parser = subparsers.add_parser(
        "backfill", help="Build the dimension a year at a time; resumes after a stop."
    )
    _add_path_args(backfill_parser, "source", "output")
    backfill_parser.add_argument(
        "--min-gap-days", type=int, metavar="N", default=MIN_GAP_DAYS
    )
    backfill_parser.set_defaults(command=_handle_backfill, options=[])

    job_parser = subparsers.add_parser("job", help="Run a job over the input tables.")
    nested_subparsers = job_parser.add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, job in JOBS.items():
        command_parser = _add_command(nested_subparsers, name, job, _handle_job)
        _add_path_args(command_parser, "source")
        command_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )

    stream_parser = subparsers.add_parser(
        "stream", help="Keep tables current from the files that land in a folder."
    )
    nested_subparsers = stream_parser.add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, (start_query, _table) in _STREAMS.items():
        command_parser = _add_command(
            nested_subparsers, name, start_query, _handle_stream
        )
        _add_path_args(command_parser, "landing", "output")
        command_parser.add_argument(
            "--max-files", type=int, metavar="N", help="the most files in one batch"
        )
    return parser


def _add_path_args(parser: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(name, help=_PATH_ARG_HELP[name])


def _add_command(
    subparsers: Any, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand whose help text and options come from the docstring and signature of ``function``."""
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    options = [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _OPTION_TYPES
    ]
    for option in options:
        required = option.default is option.empty
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            **_OPTION_TYPES[option.annotation],
            required=required,
            default=option.default,
            help=(
                None
                if required or option.default is None
                else f"default: {option.default}"
            ),
        )
    parser.set_defaults(command=handler, options=[option.name for option in options])
    return parser
