"""Incremental refresh and resumable backfill of the stored dimension."""

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tradespan import operators as ops
from tradespan.functions.dates import DateRange, start_of_day
from tradespan.operators.changes import INSERT, UPDATE
from tradespan.plans.maintenance.stored_dimension import StoredDimension
from tradespan.rules import MIN_GAP_DAYS, PERIOD_COLUMNS
from tradespan.sources.inputs import read_activity
from tradespan.workspace import Scratch, materialize, new_folder


def refresh_dimension(dimension: StoredDimension, batch: DataFrame) -> DataFrame:
    """Merge a batch of activity into ``dimension``; return its periods, each marked inserted, updated or kept."""
    previous_periods = dimension.periods()
    dimension.add_activity(batch)
    change_kind = col("change_kind")
    change_label = (
        when(change_kind == INSERT, "inserted")
        .when(change_kind == UPDATE, "updated")
        .otherwise("kept")
    )
    return (
        ops.compare_periods(previous_periods, dimension.periods())
        .filter(col("new_valid_to").isNotNull())
        .select(
            "shop_id",
            col("new_status").alias("status"),
            "valid_from",
            col("new_valid_to").alias("valid_to"),
            change_label.alias("change_kind"),
        )
    )


def backfill(
    activity: DataFrame,
    path: str,
    min_gap_days: int = MIN_GAP_DAYS,
    pause_after: int | None = None,
) -> StoredDimension:
    """Merge the unprocessed years of ``activity`` into the dimension at ``path``, oldest first.

    Each year is committed atomically with its progress checkpoint, so an interrupted year is neither lost nor
    double-counted. Shops with late-arriving rows in completed years are restated first. If ``pause_after`` is set,
    the call returns after that many years and the next call resumes from the checkpoint.
    """
    dimension = StoredDimension(
        activity.sparkSession, path, min_gap_days, sums=["active_days"]
    )
    rows_per_year = Counter(
        dict(ops.dated_rows(activity).groupBy(F.year("trans_date")).count().collect())
    )
    completed_years = dimension.table.progress.get("years_done", [])

    def get_progress() -> dict:
        return {
            "years_done": completed_years,
            "rows_done": [rows_per_year[year] for year in completed_years],
        }

    if dimension.table.progress.get("rows_done", []) != get_progress()["rows_done"]:
        _reconcile_shops(
            dimension,
            activity.filter(F.year("trans_date").isin(completed_years)),
            get_progress(),
        )
    for year in sorted(set(rows_per_year) - set(completed_years))[:pause_after]:
        completed_years = [*completed_years, year]
        dimension.add_activity(
            activity.filter(DateRange.year(year).contains("trans_date")),
            **get_progress(),
        )
    if not dimension.table.exists:
        dimension.rebuild(activity.limit(0))
    return dimension


def dimension_incremental_refresh(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    since: dt.date = dt.date(2022, 10, 1),
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Merge rows loaded on or after ``since`` into the stored dimension, and label each period with its change kind.

    If the dimension does not exist yet, it is first built from the rows loaded before ``since``.
    """
    activity = read_activity(spark, source, "loaded_at")
    is_new = col("loaded_at") >= start_of_day(since)
    dimension = StoredDimension(
        spark, output or new_folder(spark, "dimension"), min_gap_days
    )
    if not dimension.table.exists:
        dimension.rebuild(activity.filter(~is_new))
    return refresh_dimension(dimension, activity.filter(is_new))


def dimension_backfill_resume(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pause_after: int = 2,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Simulate an interrupted backfill by stopping after ``pause_after`` years and resuming from the checkpoint.

    The ``backfill`` command runs the same backfill without the interruption.
    """
    activity = read_activity(spark, source)
    output = output or new_folder(spark, "dimension")
    backfill(activity, output, min_gap_days, pause_after)
    periods = backfill(activity, output, min_gap_days).table.read()
    return periods.select(
        "shop_id",
        *PERIOD_COLUMNS,
        col("active_days").alias("trading_days"),
        col("last_active").alias("last_trans_date"),
    )


def _reconcile_shops(
    dimension: StoredDimension, activity: DataFrame, progress: dict
) -> None:
    """Restate the shops whose trading day count differs between ``activity`` and the dimension."""
    with Scratch(activity.sparkSession):
        blocks = materialize(
            ops.day_blocks(activity, min_gap_days=dimension.min_gap_days)
        )
        negated_stored_counts = dimension.table.read().select(
            "shop_id", -col("active_days")
        )
        signed_counts = blocks.select("shop_id", "active_days").union(
            negated_stored_counts
        )
        stale_shops = (
            signed_counts.groupBy("shop_id")
            .agg(F.sum("active_days").alias("missing"))
            .filter("missing != 0")
        )
        dimension.restate(
            stale_shops, blocks.join(stale_shops, "shop_id", "left_semi"), **progress
        )
