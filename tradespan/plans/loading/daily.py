"""Compact the upload log to one row per shop and trading day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tradespan.functions.values import total
from tradespan.plans.volume import deduplicate_uploads
from tradespan.sources.inputs import read_table
from tradespan.sources.stored import partition_by_days, store
from tradespan.workspace import new_folder


def activity_daily_compaction(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate uploads and aggregate them to one row per shop and trading day.

    The result overwrites the ``daily`` table. Rows with a null shop ID or date are written to ``incomplete_rows``.
    """
    output = output or new_folder(spark, "compaction")
    activity = read_table(spark, source, "shop_activity")
    store(
        activity.filter(col("shop_id").isNull() | col("trans_date").isNull()),
        f"{output}/incomplete_rows",
    )
    daily = (
        deduplicate_uploads(activity)
        .groupBy("shop_id", "trans_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_uploads"),
            total("n_trans").alias("n_trans"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return store(daily, f"{output}/daily", partition_by_days(spark, "trans_date"))
