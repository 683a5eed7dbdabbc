"""Per-shop reports."""

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lag, lit, when

from tradespan import operators as ops
from tradespan.functions.dates import (
    DateRange,
    day_count,
    quarter_end,
    overlap_day_count,
)
from tradespan.functions.values import total
from tradespan.plans.dimension.core import shop_history
from tradespan.plans.estate.counts import count_quarterly_trading_days
from tradespan.rules import CLOSED, MIN_GAP_DAYS, OPEN, REPORT_RANGE, SHOP
from tradespan.sources.inputs import read_activity, read_table
from tradespan.sources.stored import store
from tradespan.workspace import new_folder


def shop_quarter_uptime(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Count each shop's open, closed and trading days for every quarter in which it has a status."""
    blocks = ops.day_blocks(read_activity(spark, source), min_gap_days=min_gap_days)
    periods = ops.as_intervals(ops.block_history(blocks, min_gap_days=min_gap_days))
    overlap_days = overlap_day_count(
        ("first_day", "last_day"), ("q_start", quarter_end("q_start"))
    )
    status_days = (
        ops.by_quarter(ops.clip(periods, days.whole_quarters()))
        .groupBy("shop_id", "q_start")
        .agg(
            total(overlap_days, col("status") == OPEN).cast("int").alias("open_days"),
            total(overlap_days, col("status") == CLOSED)
            .cast("int")
            .alias("closed_days"),
        )
    )
    return status_days.join(
        count_quarterly_trading_days(blocks), ["shop_id", "q_start"], "left"
    ).withColumns(
        {
            "trading_days": coalesce("trading_days", lit(0)).cast("int"),
            "open_share": col("open_days") / (col("open_days") + col("closed_days")),
        }
    )


def shop_quarter_status_matrix(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Pivot each shop's status at every quarter start into columns, and count changes between consecutive quarters."""
    quarters = {
        f"q{day.month // 3 + 1}_{day.year}": day for day in days.quarter_starts()
    }
    # Aggregate boolean flags, because aggregating the status strings would force a sort-based aggregation.
    is_open = [
        F.max(when(ops.in_force(lit(day)), col("status") == OPEN)).alias(name)
        for name, day in quarters.items()
    ]
    statuses = [
        when(col(name), OPEN).when(~col(name), CLOSED).alias(name) for name in quarters
    ]
    changes = [
        when(col(previous) != col(current), 1).otherwise(0)
        for previous, current in pairwise(quarters)
    ]
    open_flags = (
        shop_history(spark, source, min_gap_days).groupBy("shop_id").agg(*is_open)
    )
    return open_flags.select(
        "shop_id", *statuses, sum(changes, lit(0)).alias("n_changes")
    )


def shop_daily_snapshot(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Write a dense daily snapshot of each shop's status, day number within the period and days since last activity."""
    states = ops.daily_states(
        read_activity(spark, source), days, min_gap_days=min_gap_days
    )
    snapshot = states.select(
        "shop_id",
        "report_day",
        "status",
        day_count("valid_from", "report_day").alias("day_in_period"),
        datediff("report_day", "last_active").alias("days_since_trade"),
    )
    return store(snapshot, output or new_folder(spark, "snapshot"))


def shop_lifecycle_summary(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Summarize activity and closures per shop, including listed shops that never traded and unlisted ones that did."""
    previous_end = lag("last_day").over(Window.partitionBy(*SHOP).orderBy("first_day"))
    spells = ops.activity_spells(
        read_activity(spark, source), min_gap_days=min_gap_days
    )
    lifecycle_stats = (
        spells.withColumn("idle_days", datediff("first_day", previous_end) - 1)
        .groupBy("shop_id")
        .agg(
            F.min("first_day").alias("first_date"),
            F.max("last_day").alias("last_date"),
            F.sum("active_days").alias("trading_days"),
            count("idle_days").alias("n_closures"),
            F.sum("idle_days").alias("closed_days"),
            F.max("idle_days").alias("longest_closure_days"),
        )
    )
    listed_shops = read_table(spark, source, "shops", "shop_id").withColumn(
        "is_listed", lit(True)
    )
    return listed_shops.join(lifecycle_stats, "shop_id", "full").fillna(
        {
            "is_listed": False,
            "trading_days": 0,
            "n_closures": 0,
            "closed_days": 0,
            "longest_closure_days": 0,
        }
    )


def silent_shops_watchlist(
    spark: SparkSession,
    source: str,
    *,
    as_of: dt.date = REPORT_RANGE.last,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """List shops still marked open whose inactivity has reached the threshold or exceeds their longest previous gap."""
    activity = read_activity(spark, source).filter(col("trans_date") <= as_of)
    inactive_days = col("silent_days")
    return (
        ops.day_gaps(ops.day_blocks(activity))
        .groupBy("shop_id")
        .agg(
            F.max("trans_date").alias("last_date"),
            datediff(lit(as_of), F.max("trans_date")).alias("silent_days"),
            F.max("gap_days").alias("longest_gap_days"),
        )
        .withColumn("past_threshold", inactive_days >= min_gap_days)
        .filter(col("past_threshold") | (inactive_days > col("longest_gap_days")))
    )
