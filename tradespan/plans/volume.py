"""Trading volume: the sum of ``n_trans`` over deduplicated rows, net of refunds and treating nulls as 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tradespan import operators as ops
from tradespan.functions.values import total
from tradespan.sources.inputs import read_table


def deduplicate_uploads(activity: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-null shop and date, with each row's occurrence count as ``n_rows``."""
    return (
        ops.dated_rows(activity)
        .groupBy(*activity.columns)
        .agg(count("*").alias("n_rows"))
    )


def read_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Read the activity log and apply ``deduplicate_uploads``."""
    return deduplicate_uploads(read_table(spark, source, "shop_activity"))


def read_daily_volume(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per shop and trading day, with the daily volume as ``n_trans``."""
    return (
        read_uploads(spark, source)
        .groupBy("shop_id", "trans_date")
        .agg(total("n_trans").alias("n_trans"))
    )
