"""Streaming ingestion of CSV activity files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from tradespan.sources import csv_feed
from tradespan.sources.csv_feed import STANDARD_LAYOUT, CsvLayout
from tradespan.sources.stored import StoredTable, partition_by_days
from tradespan.streaming.batches import is_new_batch, start
from tradespan.streaming.replay import replay_csv_feed

_SHOP_DAY_KEY = ("shop_id", "trans_date")
_TRADING_DAYS_SCHEMA = "shop_id bigint, trans_date date, n_lines bigint, n_files bigint"


def ingest_files(
    text: DataFrame,
    output: str,
    *,
    headers: Sequence[str] = STANDARD_LAYOUT.headers,
    date_patterns: Sequence[str] = STANDARD_LAYOUT.date_patterns,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``trading_days`` and ``rejected_lines`` from a ``csv_feed.stream_files`` stream."""
    spark = text.sparkSession
    trading_days = StoredTable(
        spark, f"{output}/trading_days", partition_by_days(spark, "trans_date")
    )
    rejected = StoredTable(spark, f"{output}/rejected_lines")

    def sum_counts(counts: DataFrame) -> DataFrame:
        # Each file belongs to exactly one batch, so distinct file counts are also additive across batches.
        return counts.groupBy(*_SHOP_DAY_KEY).agg(
            F.sum("n_lines").alias("n_lines"), F.sum("n_files").alias("n_files")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_feed.ParsedCsvFiles(batch, CsvLayout(headers, date_patterns))
        if is_new_batch(rejected, batch_id):
            rejected.append(parsed.rejected(), batch_id=batch_id)
        if is_new_batch(trading_days, batch_id):
            by_shop_day = parsed.activity().groupBy(*_SHOP_DAY_KEY)
            counts = by_shop_day.agg(
                count("*").alias("n_lines"),
                count_distinct("file_name").alias("n_files"),
            )
            trading_days.accumulate(
                counts, _SHOP_DAY_KEY, sum_counts, batch_id=batch_id
            )

    return start(text, output, process_batch, every)


def stream_csv_ingest(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replay the CSV files as a stream and return each shop's trading days with their line and file counts."""
    output = replay_csv_feed(spark, source, ingest_files, output)
    trading_days = StoredTable(spark, f"{output}/trading_days")
    return (
        trading_days.read()
        if trading_days.exists
        else spark.createDataFrame([], _TRADING_DAYS_SCHEMA)
    )
