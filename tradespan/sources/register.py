"""Shop attribute lookups from the shop register and the district table. Either may have no match for a shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, timestamp_add

from tradespan.functions.values import normalize_label
from tradespan.operators.skew import Lookup, lookup_join
from tradespan.sources.inputs import read_table

UNKNOWN_FORMAT = "unknown"


def read_shop_districts(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Return every registered shop with its ``district_id`` and the given district columns."""
    shops = read_table(spark, source, "shops", "shop_id", "district_id")
    return shops.join(
        read_table(spark, source, "districts", "district_id", *columns),
        "district_id",
        "left",
    )


def with_shop_format(df: DataFrame, source: str) -> DataFrame:
    """Add the normalized ``shop_format`` to a DataFrame with few rows per shop."""
    shops = read_table(df.sparkSession, source, "shops", "shop_id", "shop_format")
    formats = shops.withColumn("shop_format", normalize_label("shop_format"))
    return df.join(formats, "shop_id", "left").fillna({"shop_format": UNKNOWN_FORMAT})


def read_utc_offsets(spark: SparkSession, source: str) -> Lookup:
    """Return a lookup of ``utc_offset_minutes`` for shops with a known, non-zero UTC offset."""
    offsets = read_shop_districts(spark, source, "utc_offset_minutes").filter(
        col("utc_offset_minutes") != 0
    )
    return Lookup.of(offsets.drop("district_id"))


def with_local_day(receipts: DataFrame, offsets: Lookup) -> DataFrame:
    """Add ``local_day``, the date of ``sold_at`` in the shop's local time. Shops without an offset default to UTC."""
    local_time = timestamp_add(
        "MINUTE", coalesce("utc_offset_minutes", lit(0)), "sold_at"
    )
    return lookup_join(receipts, offsets, ["shop_id"], "left").select(
        *receipts.columns, local_time.cast("date").alias("local_day")
    )
