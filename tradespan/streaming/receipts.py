"""Structured Streaming jobs for till receipts.

Duplicate receipts can arrive arbitrarily late, so Spark deduplicates against all previously seen IDs with no watermark.
"""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count
from pyspark.sql.streaming import StreamingQuery

from tradespan import operators as ops
from tradespan.functions.dates import day_bin
from tradespan.plans.quality.declared import read_declared_closures
from tradespan.rules import MIN_GAP_DAYS, SHOP
from tradespan.sources.register import read_utc_offsets, with_local_day
from tradespan.sources.stored import StoredTable, partition_by_days, read_stored
from tradespan.streaming.batches import is_new_batch, start
from tradespan.streaming.replay import Feed, replay_table
from tradespan.workspace import Scratch

_FEED = Feed("till_receipts", ("receipt_id", "shop_id", "sold_at"), arrival="sent_at")
_SHOP_DAY_KEY = ("shop_id", "trans_date")


def maintain_daily_activity(
    receipts: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the receipt count and first and last sale times per shop and day in the ``daily`` table."""
    spark = receipts.sparkSession
    daily_table = StoredTable(
        spark, f"{output}/daily", partition_by_days(spark, "trans_date")
    )

    def merge_daily_aggregates(daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy(*_SHOP_DAY_KEY).agg(
            F.sum("n_trans").alias("n_trans"),
            F.min("first_sold_at").alias("first_sold_at"),
            F.max("last_sold_at").alias("last_sold_at"),
        )

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        daily_df = sales_df.groupBy(*_SHOP_DAY_KEY).agg(
            count("*").alias("n_trans"), *_first_and_last_sale()
        )
        daily_table.accumulate(
            daily_df, _SHOP_DAY_KEY, merge_daily_aggregates, batch_id=batch_id
        )

    return _start_deduplicated_receipt_stream(
        receipts, output, daily_table, process_batch, every
    )


def maintain_sessions(
    receipts: DataFrame,
    output: str,
    *,
    min_gap_days: int = MIN_GAP_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize receipts by shop into the ``sessions`` table, using an inactivity gap of ``min_gap_days``."""
    spark = receipts.sparkSession
    sessions_table = StoredTable(
        spark,
        f"{output}/sessions",
        partition_by_days(spark, "CAST(last_sold_at AS DATE)"),
    )
    sessions_table.require_built_with(min_gap_days=min_gap_days)
    min_gap = dt.timedelta(min_gap_days)

    def merge_sessions(spans_df: DataFrame) -> DataFrame:
        return ops.merge_spans(
            spans_df,
            SHOP,
            min_gap,
            first="first_sold_at",
            last="last_sold_at",
            sums=["n_receipts"],
        )

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        # A time bucket as wide as the gap cannot contain two sessions, so its receipts are aggregated without sorting.
        buckets = sales_df.groupBy(
            "shop_id", day_bin("trans_date", min_gap_days).alias("slice")
        )
        spans_df = buckets.agg(
            *_first_and_last_sale(), count("*").alias("n_receipts")
        ).drop("slice")
        if not sessions_table.exists:
            sessions_table.replace(
                merge_sessions(spans_df), batch_id=batch_id, min_gap_days=min_gap_days
            )
            return
        cutoffs_df = sales_df.groupBy(*SHOP).agg(
            (F.min("sold_at") - min_gap).alias("reach")
        )
        recent_df = sessions_table.read_near(
            cutoffs_df.select(col("reach").alias("last_sold_at")), and_later=True
        )
        candidates_df = (
            recent_df.join(cutoffs_df, "shop_id")
            .filter(col("last_sold_at") > col("reach"))
            .drop("reach")
        )
        sessions_table.swap(
            candidates_df,
            merge_sessions(candidates_df.unionByName(spans_df)),
            batch_id=batch_id,
        )

    return _start_deduplicated_receipt_stream(
        receipts, output, sessions_table, process_batch, every
    )


def flag_receipts_while_closed(
    receipts: DataFrame, output: str, *, source: str, every: str | None = None
) -> StreamingQuery:
    """Append receipts issued during a shop's declared closure to the ``flagged`` table.

    Closure periods and shop UTC offsets are read from ``source`` when the job starts.
    """
    spark = receipts.sparkSession
    flagged_table = StoredTable(
        spark, f"{output}/flagged", partition_by_days(spark, "local_day")
    )
    utc_offsets = read_utc_offsets(spark, source)
    closure_lookup = _build_closure_lookup(spark, source)
    is_closed = col("local_day").between(col("first_day"), col("last_day"))

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        flagged_df = ops.lookup_join(
            with_local_day(sales_df, utc_offsets), closure_lookup, SHOP, where=is_closed
        )
        flagged_table.append(
            flagged_df.select("receipt_id", "shop_id", "local_day", "period_id"),
            batch_id=batch_id,
        )

    return _start_deduplicated_receipt_stream(
        receipts, output, flagged_table, process_batch, every
    )


def stream_daily_activity(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replay receipts and return daily activity, counting each receipt once however late its duplicates arrive."""
    output = replay_table(spark, source, _FEED, maintain_daily_activity, output)
    return read_stored(spark, f"{output}/daily")


def stream_trading_sessions(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replay receipts and return each shop's trading sessions. A late-arriving receipt can merge two sessions."""
    output = replay_table(spark, source, _FEED, maintain_sessions, output)
    return read_stored(spark, f"{output}/sessions")


def stream_receipts_while_closed(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replay receipts and return those issued on a day when the shop was declared closed."""
    output = replay_table(
        spark, source, _FEED, partial(flag_receipts_while_closed, source=source), output
    )
    return read_stored(spark, f"{output}/flagged")


def _start_deduplicated_receipt_stream(
    receipts: DataFrame,
    output: str,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Stream deduplicated receipts with no nulls to ``process_batch``, skipping batches already applied to ``table``."""
    spark = receipts.sparkSession

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so it must be evaluated once and in full, even on a retry.
        # Read it back with the caller's session, because a stateful stream's session has adaptive execution disabled.
        with Scratch(spark) as scratch:
            batch_df.write.parquet(batch_path := scratch.new_folder("batch"))
            if is_new_batch(table, batch_id):
                sales_df = spark.read.schema(batch_df.schema).parquet(batch_path)
                process_batch(
                    sales_df.withColumn("trans_date", col("sold_at").cast("date")),
                    batch_id,
                )

    return start(
        receipts.select(*_FEED.columns).dropna().dropDuplicates(["receipt_id"]),
        output,
        apply_batch,
        every,
    )


def _first_and_last_sale() -> tuple[Column, Column]:
    return F.min("sold_at").alias("first_sold_at"), F.max("sold_at").alias(
        "last_sold_at"
    )


def _build_closure_lookup(spark: SparkSession, source: str) -> ops.Lookup:
    """Build a lookup of non-overlapping closure intervals, each with the lowest ``period_id`` that covers it."""
    # Bitwise NOT reverses the sort order of the IDs and, unlike negation, cannot overflow.
    intervals_df = ops.resolve_overlaps(
        read_declared_closures(spark, source), SHOP, bitwise_not("period_id")
    )
    labelled_df = intervals_df.withColumn("period_id", bitwise_not("winner"))
    return ops.Lookup.of(ops.join_adjacent(labelled_df, ["shop_id", "period_id"]))
