"""Variants of the dimension for alternative closure rules, source logs and entity types."""

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, to_date

from tradespan import operators as ops
from tradespan.functions.values import normalize_label
from tradespan.rules import MIN_GAP_DAYS, PERIOD_COLUMNS, REPORT_RANGE
from tradespan.sources.inputs import read_activity, read_table
from tradespan.sources.register import read_utc_offsets, with_local_day


class EntityLog(NamedTuple):
    """Source table, key column, time column and closure threshold for one entity type."""

    kind: str
    table: str
    key: str
    time: str
    min_gap_days: int


ENTITY_LOGS = (
    EntityLog("supplier", "lineitem", "l_suppkey", "l_shipdate", 30),
    EntityLog("customer", "orders", "o_custkey", "o_orderdate", 30),
    EntityLog("user", "events", "user_id", "ts", 3),
)


def status_history_idle_days(
    spark: SparkSession, source: str, *, idle_days: int = 30
) -> DataFrame:
    """Build the dimension with the threshold given in full idle days (the date difference minus one)."""
    return ops.status_history(read_activity(spark, source), min_gap_days=idle_days + 1)


def gap_labelled_runs(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Build the dimension in the legacy export format, which labels the trading day after a long gap as closed."""
    return ops.gap_labelled_runs(
        read_activity(spark, source), min_gap_days=min_gap_days
    )


def status_history_trailing_closure(
    spark: SparkSession,
    source: str,
    *,
    as_of: dt.date = REPORT_RANGE.last,
    min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Build the dimension as of a date, with a trailing closed period for shops that have not resumed trading."""
    return ops.history_as_of(
        read_activity(spark, source), as_of, min_gap_days=min_gap_days
    )


def status_history_positive_days(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Build the dimension from rows with positive ``n_trans``, so empty uploads and refunds do not split a closure."""
    positive_activity = read_activity(spark, source, "n_trans").filter(
        col("n_trans") > 0
    )
    return ops.status_history(positive_activity, min_gap_days=min_gap_days)


def status_history_adaptive_threshold(
    spark: SparkSession,
    source: str,
    *,
    min_gap_days: int = MIN_GAP_DAYS,
    median_multiple: int = 3
) -> DataFrame:
    """Build the dimension with a per-shop threshold, so shops that always trade infrequently are not marked closed."""
    activity = read_activity(spark, source)
    return ops.adaptive_history(
        activity, min_gap_days=min_gap_days, median_multiple=median_multiple
    )


def status_history_by_channel(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Build open and closed periods per shop and sales channel from individual receipts."""
    receipts = read_table(
        spark, source, "till_receipts", "shop_id", "channel", "sold_at"
    )
    normalized = receipts.withColumn("channel", normalize_label("channel"))
    return ops.status_history(
        normalized, ["shop_id", "channel"], "sold_at", min_gap_days
    )


def status_history_local_days(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Build the dimension from receipts, using each receipt's date in its shop's local time."""
    receipts = read_table(spark, source, "till_receipts", "shop_id", "sold_at").dropna()
    # A UTC day overlaps at most two local days, so its first and last receipts identify which of them had activity.
    boundary_receipts = (
        receipts.groupBy("shop_id", to_date("sold_at"))
        .agg(F.min("sold_at").alias("earliest"), F.max("sold_at").alias("latest"))
        .select("shop_id", explode(array("earliest", "latest")).alias("sold_at"))
    )
    localized = with_local_day(boundary_receipts, read_utc_offsets(spark, source))
    return ops.status_history(localized, date="local_day", min_gap_days=min_gap_days)


def entity_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Build a combined status history for suppliers, customers and users, each with its own log and threshold."""

    def build_history(log: EntityLog) -> DataFrame:
        activity = read_table(spark, source, log.table, log.key, log.time)
        periods = ops.status_history(activity, [log.key], log.time, log.min_gap_days)
        return periods.select(
            lit(log.kind).alias("entity_kind"),
            col(log.key).alias("entity_id"),
            *PERIOD_COLUMNS
        )

    return reduce(DataFrame.unionByName, map(build_history, ENTITY_LOGS))
