"""Incrementally update the dimension and its downstream tables from a stream of activity rows."""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tradespan import operators as ops
from tradespan.functions.dates import DateRange
from tradespan.plans.maintenance.stored_dimension import StoredDimension
from tradespan.rules import (
    CLOSED,
    END_OF_TIME,
    MIN_GAP_DAYS,
    PERIOD_COLUMNS,
    REPORT_RANGE,
)
from tradespan.sources.stored import (
    Changes,
    StoredTable,
    partition_by_days,
    read_stored,
)
from tradespan.streaming.batches import is_new_batch, start, with_batch_id
from tradespan.streaming.replay import Feed, replay_table

_FEED = Feed("shop_activity", ("shop_id", "trans_date"), arrival="loaded_at")

# Applies the period changes since its last run to a downstream table and commits the consumed ``dimension_version``.
ChangeConsumer = Callable[[StoredTable, StoredDimension, Changes], None]


def maintain_dimension(
    activity: DataFrame,
    output: str,
    *,
    followers: Mapping[str, ChangeConsumer] | None = None,
    min_gap_days: int = MIN_GAP_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of ``activity`` into the ``dimension`` table, then run the consumers in ``followers``.

    By default all ``CHANGE_CONSUMERS`` run, sharing one merge. A consumer added later is backfilled on the next batch.
    """
    spark = activity.sparkSession
    dimension = StoredDimension(spark, f"{output}/dimension", min_gap_days)
    followers = CHANGE_CONSUMERS if followers is None else followers
    consumers = [
        (StoredTable(spark, f"{output}/{name}"), consumer)
        for name, consumer in followers.items()
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(dimension.table, batch_id):
            dimension.add_activity(batch, batch_id=batch_id)
        changes_since = cache(dimension.table.changes_since)
        for table, consumer in consumers:
            if _get_consumed_version(table) < dimension.table.version:
                consumer(table, dimension, changes_since(_get_consumed_version(table)))

    return start(activity.select(*_FEED.columns), output, process_batch, every)


def update_open_counts(
    counts: StoredTable,
    dimension: StoredDimension,
    changes: Changes,
    days: DateRange = REPORT_RANGE,
) -> None:
    """Apply the batch's net changes to the count of shops open at each quarter start."""
    decrements = ops.open_at_quarter_start(changes.retired, days).withColumn(
        "n", -col("n")
    )
    partial_counts = ops.open_at_quarter_start(changes.added, days).union(decrements)
    if counts.exists:
        partial_counts = partial_counts.union(counts.read())
    totals = partial_counts.groupBy("q_start").agg(F.sum("n").alias("num_shops_open"))
    counts.replace(
        totals.filter(col("num_shops_open") > 0),
        dimension_version=dimension.table.version,
    )


def update_alerts(
    alerts: StoredTable, dimension: StoredDimension, changes: Changes
) -> None:
    """Store an alert for every activity gap that has reached the threshold as of the latest trading day of any shop.

    Resolved alerts are derived from the changed closures. Event time also advances for shops with no new rows, so
    active alerts are recomputed from all current periods, without a shuffle.
    """

    def build_alerts(
        periods: DataFrame, last_date: Column, reopened_on: Column
    ) -> DataFrame:
        dates = periods.select(
            "shop_id",
            last_date,
            date_add(last_date, dimension.min_gap_days),
            reopened_on,
        )
        return dates.toDF("shop_id", "last_date", "alert_date", "reopened_on")

    def build_resolved_alerts(periods: DataFrame) -> DataFrame:
        closures = periods.filter(col("status") == CLOSED)
        return build_alerts(
            closures, date_sub("valid_from", 1), date_add("valid_to", 1)
        )

    current_periods = dimension.table.read().filter(col("valid_to") == END_OF_TIME)
    candidates = build_alerts(
        current_periods, col("last_active"), lit(None).cast("date")
    )
    active_alerts = candidates.filter(
        col("alert_date") <= current_periods.agg(F.max("last_active")).scalar()
    )
    new_alerts = build_resolved_alerts(changes.added).union(active_alerts)
    version = dimension.table.version
    if alerts.exists:
        stale_alerts = build_resolved_alerts(changes.retired).union(
            alerts.read().filter(isnull("reopened_on"))
        )
        alerts.swap(stale_alerts, new_alerts, dimension_version=version)
    else:
        layout = f"coalesce({partition_by_days(current_periods.sparkSession, 'reopened_on')}, -1)"
        alerts.replace(new_alerts, layout, dimension_version=version)


def append_changes(
    feed: StoredTable, dimension: StoredDimension, changes: Changes
) -> None:
    """Append the batch's period inserts, updates and deletes to the change feed, tagged with its ``batch_id``."""
    events = ops.compare_periods(*changes).dropna(subset="change_kind")
    feed.append(
        with_batch_id(events, dimension.table.progress["batch_id"]),
        dimension_version=dimension.table.version,
    )


CHANGE_CONSUMERS = {
    "open_counts": update_open_counts,
    "alerts": update_alerts,
    "changes": append_changes,
}


def stream_dimension_upsert(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replay the activity log and return the dimension. Late rows can shorten, split or delete stored closures."""
    job = partial(maintain_dimension, followers={})
    output = replay_table(spark, source, _FEED, job, output)
    return read_stored(spark, f"{output}/dimension").select("shop_id", *PERIOD_COLUMNS)


def stream_quarter_open_counts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replay the activity log and return the incrementally maintained count of shops open at each quarter start."""
    return _replay_consumer(spark, source, "open_counts", output).orderBy("q_start")


def stream_closure_alerts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Return alerts raised after 30 days of inactivity, resolved on reopening and retracted if invalidated."""
    return _replay_consumer(spark, source, "alerts", output)


def stream_dimension_change_feed(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replay the activity log and return every period insert, update and delete.

    Applying the changes in ``batch_id`` order, keyed by shop and ``valid_from``, reproduces the dimension.
    """
    return _replay_consumer(spark, source, "changes", output)


def _get_consumed_version(table: StoredTable) -> int:
    return table.progress.get("dimension_version", 0)


def _replay_consumer(
    spark: SparkSession, source: str, name: str, output: str | None
) -> DataFrame:
    job = partial(maintain_dimension, followers={name: CHANGE_CONSUMERS[name]})
    output = replay_table(spark, source, _FEED, job, output)
    return read_stored(spark, f"{output}/{name}")
