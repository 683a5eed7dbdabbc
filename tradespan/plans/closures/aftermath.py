"""Closure analysis based on trading activity before, during and after each closure."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)

from tradespan import operators as ops
from tradespan.functions.dates import DAYS_PER_YEAR, day_bin
from tradespan.functions.values import safe_divide, total
from tradespan.plans.dimension.steps import closed_periods
from tradespan.plans.volume import read_daily_volume, deduplicate_uploads
from tradespan.rules import MIN_GAP_DAYS, SHOP
from tradespan.sources.inputs import read_table
from tradespan.workspace import Scratch, materialize


def recurring_closures(
    spark: SparkSession,
    source: str,
    *,
    tolerance_days: int = 14,
    min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Match each closure to the shop's closure that started about a year earlier, and flag seasonal closures."""
    min_offset = DAYS_PER_YEAR - tolerance_days
    max_offset = DAYS_PER_YEAR + tolerance_days
    window = Window.partitionBy(*SHOP).orderBy(unix_date("closed_from"))
    prior_year = window.rangeBetween(-max_offset, -min_offset)
    next_year = window.rangeBetween(min_offset, max_offset)
    return closed_periods(spark, source, min_gap_days=min_gap_days).select(
        "shop_id",
        "closed_from",
        "closed_to",
        F.max("closed_from").over(prior_year).alias("prior_from"),
        F.max("closed_to").over(prior_year).alias("prior_to"),
        (count("*").over(prior_year) + count("*").over(next_year) > 0).alias(
            "is_recurring"
        ),
    )


def reopening_recovery(
    spark: SparkSession,
    source: str,
    *,
    span_days: int = 28,
    min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Compare a shop's transaction volume in the ``span_days`` days before and after each closure.

    Closures are joined to the activity log on shop and week. Including the week in the join key reduces skew from busy
    shops, and if the join shuffles the log, deduplication reuses that partitioning.
    """
    before = (date_sub("closed_from", span_days), date_sub("closed_from", 1))
    after = (date_add("closed_to", 1), date_add("closed_to", span_days))
    weeks = array_union(
        *(
            sequence(day_bin(start, 7), day_bin(end, 7))
            for start, end in (before, after)
        )
    )
    closures = closed_periods(spark, source, min_gap_days=min_gap_days).drop(
        "idle_days"
    )
    closure_weeks = ops.Lookup.of(closures.withColumn("week", explode(weeks)))
    is_before, is_after = (
        col("trans_date").between(*bounds) for bounds in (before, after)
    )
    activity = read_table(spark, source, "shop_activity").withColumn(
        "week", day_bin("trans_date", 7)
    )
    return (
        deduplicate_uploads(
            activity.join(closure_weeks.hinted(), ["shop_id", "week"]).filter(
                is_before | is_after
            )
        )
        .groupBy("shop_id", "closed_from", "closed_to")
        .agg(
            total("n_trans", is_before).alias("volume_before"),
            total("n_trans", is_after).alias("volume_after"),
        )
        .withColumn(
            "recovery_ratio", safe_divide(col("volume_after"), col("volume_before"))
        )
    )


def closure_lost_trade(
    spark: SparkSession,
    source: str,
    *,
    span_days: int = 28,
    min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Estimate the transactions lost to each closure, using the other shops in the district as a baseline.

    The shop's volume in the preceding ``span_days`` days is scaled by the ratio of peer volume during the closure to
    peer volume in those days. To avoid joining closures to individual peers, the district's running totals are looked
    up on the shop's trading days immediately before and after the closure, and the shop's own volume is subtracted.
    """
    ops.check_threshold(min_gap_days)

    def date_window(partition_key: str) -> WindowSpec:
        return Window.partitionBy(partition_key).orderBy(unix_date("trans_date"))

    def rolling_volume(partition_key: str) -> Column:
        return F.sum("n_trans").over(
            date_window(partition_key).rangeBetween(1 - span_days, 0)
        )

    with Scratch(spark) as scratch:
        shop_districts = read_table(spark, source, "shops", "shop_id", "district_id")
        daily_volume = materialize(
            read_daily_volume(spark, source)
            .join(shop_districts, "shop_id", "left")
            .withColumn("volume_before", rolling_volume("shop_id"))
            .withColumn("next_day", lead("trans_date").over(date_window("shop_id")))
        )
        by_district_day = daily_volume.dropna(subset="district_id").groupBy(
            "district_id", "trans_date"
        )
        lookup = ops.Lookup.of(
            by_district_day.agg(F.sum("n_trans").alias("n_trans")).select(
                "district_id",
                col("trans_date").alias("day"),
                struct(
                    col("n_trans").alias("today"),
                    rolling_volume("district_id").alias("recent"),
                    F.sum("n_trans").over(date_window("district_id")).alias("so_far"),
                ).alias("volumes"),
            )
        )
        closures = daily_volume.filter(
            datediff("next_day", "trans_date") >= min_gap_days
        )
        for column, alias in (("trans_date", "eve"), ("next_day", "reopening")):
            joined = ops.lookup_join(
                closures.withColumn("day", col(column)),
                lookup,
                ["district_id", "day"],
                "left",
            )
            closures = joined.withColumnRenamed("volumes", alias)
        peers_before = coalesce(col("eve.recent") - col("volume_before"), lit(0))
        peers_during = coalesce(
            col("reopening.so_far") - col("reopening.today") - col("eve.so_far"), lit(0)
        )
        return scratch.keep(
            closures.select(
                "shop_id",
                date_add("trans_date", 1).alias("closed_from"),
                date_sub("next_day", 1).alias("closed_to"),
                "volume_before",
                peers_before.alias("peer_volume_before"),
                peers_during.alias("peer_volume_during"),
                safe_divide(
                    col("volume_before").cast("double") * peers_during, peers_before
                ).alias("lost_trans"),
            )
        )
