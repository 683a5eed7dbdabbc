"""Helpers for building small test inputs and computing expected results by brute force."""

import datetime as dt
import json
from collections import Counter, defaultdict
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tradespan.sources.files import Folder
from tradespan.sources.inputs import SCHEMAS
from tradespan.workspace import get_shared_folder

OPEN_END_DATE = dt.date(9999, 12, 31)
ONE_DAY = dt.timedelta(1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(value):
    """Return a date from an ISO string or a day offset from 2021-01-01."""
    return (
        dt.date.fromisoformat(value)
        if isinstance(value, str)
        else dt.date(2021, 1, 1) + dt.timedelta(value)
    )


def make_timestamp(value, **offset):
    """Return the start of ``day(value)`` plus an offset such as ``hours=3``."""
    return dt.datetime.combine(day(value), dt.time()) + dt.timedelta(**offset)


def rows(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return to_multiset(df.collect())


def to_multiset(records):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in records
    )


def create_arrow_table(records, schema):
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*records)) or [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def create_df(spark, records, schema):
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_activity_df(spark, records):
    """Create an activity DataFrame from (shop_id, date) pairs."""
    return create_df(spark, records, "shop_id bigint, trans_date date")


def write_tables(output_dir, **tables):
    assert set(tables) <= set(SCHEMAS)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def query_duckdb(source, sql):
    """Run ``sql`` in DuckDB against the tables in ``source`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(source) / name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collapse_runs(labelled_days):
    """Collapse date-ordered (day, label) pairs into one (label, start date, end date) tuple per run of equal labels."""
    grouped = (
        (label, [pair[0] for pair in pairs])
        for label, pairs in groupby(labelled_days, lambda pair: pair[1])
    )
    return [(label, days[0], days[-1]) for label, days in grouped]


def days_between(start_date, end_date):
    return [
        start_date + dt.timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def expected_history(records, min_gap_days=30):
    """Build the expected status dimension from (shop_id, date) pairs by evaluating each day individually."""
    dates_by_shop = defaultdict(set)
    for shop_id, date, *_ in records:
        if shop_id is not None and date is not None:
            dates_by_shop[shop_id].add(date)

    def get_status(active_dates, as_of):
        gap = min(date for date in active_dates if date >= as_of) - max(
            date for date in active_dates if date <= as_of
        )
        return "closed" if gap.days >= min_gap_days else "open"

    def build_periods(active_dates):
        return collapse_runs(
            (as_of, get_status(active_dates, as_of))
            for as_of in days_between(min(active_dates), max(active_dates))
        )

    return to_multiset(
        (
            shop_id,
            status,
            start_date,
            OPEN_END_DATE if end_date == max(active_dates) else end_date,
        )
        for shop_id, active_dates in dates_by_shop.items()
        for status, start_date, end_date in build_periods(active_dates)
    )


def list_scratch_tables(spark):
    """Return the set of paths in the session's shared folder."""
    return set(Path(get_shared_folder(spark)).iterdir())


def run_with_row_metrics(spark, log_dir, job):
    """Run ``job()`` and return its result and the number of rows shuffled or written, using an event log in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        result = job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    n_shuffled = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )
    return result, n_shuffled + sum(
        metrics["Output Metrics"]["Records Written"] for metrics in task_metrics
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(table, version):
    """Simulate a crash after a table version's files are written but before the version is committed."""
    original_create = Folder.create

    def create_or_fail(folder, name, text):
        if folder.path.endswith(table) and name == f"versions/{version:08d}.json":
            raise Stopped(table)
        original_create(folder, name, text)

    with mock.patch.object(Folder, "create", create_or_fail):
        yield
