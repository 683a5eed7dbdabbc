"""Replay a stored table as a stream to backfill a streaming job or validate it against the batch jobs.

Rows are written to ``<output>/landing`` in several file deliveries. The job stops after each one and resumes from its
checkpoint, as a scheduled job would, and can then continue with live data in the same directories.

Each delivery is staged and then renamed into place, so its directory also serves as a completion marker. To resume an
interrupted replay, run it again with the same ``output``.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tradespan.sources import csv_archive, csv_feed
from tradespan.sources.files import Folder
from tradespan.sources.inputs import read_table, stream_table
from tradespan.workspace import new_folder

DEFAULT_DELIVERY_COUNT = 3

StreamJob = Callable[[DataFrame, str], StreamingQuery]


class Feed(NamedTuple):
    """A streaming job's input ``table``, required ``columns`` and ``arrival`` time column."""

    table: str
    columns: tuple[str, ...]
    arrival: str


def replay_table(
    spark: SparkSession,
    source: str,
    feed: Feed,
    job: StreamJob,
    output: str | None,
    n_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> str:
    """Run ``job(stream, output)`` over an input table in arrival order and return the output path."""
    source_df = read_table(
        spark, source, feed.table, *dict.fromkeys([*feed.columns, feed.arrival])
    )
    arrival_col = col(feed.arrival)
    min_max_exprs = (
        unix_date(agg_fn(arrival_col).cast("date")) for agg_fn in (F.min, F.max)
    )
    n_rows, first_day, last_day = (
        source_df.agg(count("*"), *min_max_exprs).fillna(0).first()
    )
    boundaries = [
        first_day + (last_day + 1 - first_day) * i // n_deliveries
        for i in range(n_deliveries + 1)
    ]
    writers = [
        source_df.filter((arrival_col >= start) & (arrival_col < end))
        .select(*feed.columns)
        .write.parquet
        for start, end in pairwise(
            date_from_unix_date(lit(day)).cast("timestamp_ntz") for day in boundaries
        )
    ]
    plan = {"n_rows": n_rows, "cuts": boundaries}
    return _run_replay(
        spark, plan, writers, partial(stream_table, name=feed.table), job, output
    )


def replay_csv_feed(
    spark: SparkSession,
    source: str,
    job: StreamJob,
    output: str | None,
    n_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> str:
    """Run ``job(stream, output)`` over the archived CSV files in arbitrary order and return the output path."""
    lines_df = read_table(spark, source, "activity_csv_lines")
    # Hash by file name so that all lines of a file go to the same delivery.
    delivery_id = pmod(xxhash64("file_name"), n_deliveries)
    writers = [
        partial(csv_archive.restore_files, lines_df.filter(delivery_id == i))
        for i in range(n_deliveries)
    ]
    plan = {"n_rows": lines_df.count(), "deliveries": n_deliveries}
    return _run_replay(spark, plan, writers, csv_feed.stream_files, job, output)


def _run_replay(
    spark: SparkSession,
    plan: dict,
    writers: Sequence[Callable[[str], None]],
    open_stream: Callable[[SparkSession, str], DataFrame],
    job: StreamJob,
    output: str | None,
) -> str:
    folder = Folder(spark, output or new_folder(spark, "replay"))
    if not folder.exists("replay.json"):
        folder.create("replay.json", json.dumps(plan))
    elif (saved_plan := json.loads(folder.read("replay.json"))) != plan:
        raise ValueError(
            f"the replay in {folder.path} began with {saved_plan}, but the table now gives {plan}"
        )
    delivery_paths = [f"landing/delivery-{i}" for i in range(len(writers))]
    for delivery_path, writer in zip(delivery_paths, writers):
        if not folder.exists(delivery_path):
            folder.rename(folder.stage(writer), delivery_path)
        job(
            open_stream(spark, f"{folder.path}/landing"), folder.path
        ).awaitTermination()
    return folder.path
