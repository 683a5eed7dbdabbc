"""Closure duration statistics and their sensitivity to the gap threshold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lead,
    least,
    lit,
    product,
    row_number,
    sequence,
)

from tradespan import operators as ops
from tradespan.plans.dimension.steps import closed_periods
from tradespan.rules import MIN_GAP_DAYS, SHOP
from tradespan.sources.inputs import read_activity
from tradespan.sources.register import read_shop_districts, with_shop_format


def closure_threshold_sweep(
    spark: SparkSession, source: str, *, lowest: int = 2, highest: int = 120
) -> DataFrame:
    """Count closures, affected shops and idle days for each gap threshold from ``lowest`` to ``highest``.

    The log is scanned once. Each gap is counted at the highest threshold it meets, and each shop at the threshold of
    its longest gap; a cumulative sum in descending order then gives the totals for every threshold.
    """
    ops.check_threshold(lowest)
    gaps = ops.day_gaps(ops.day_blocks(read_activity(spark, source))).filter(
        col("gap_days") >= lowest
    )
    per_shop = gaps.groupBy(
        "shop_id", least("gap_days", lit(highest)).alias("min_gap_days")
    ).agg(count("*").alias("n_closures"), F.sum(col("gap_days") - 1).alias("idle_days"))
    is_longest = col("min_gap_days") == F.max("min_gap_days").over(
        Window.partitionBy(*SHOP)
    )
    counts = per_shop.select(
        "min_gap_days",
        "n_closures",
        is_longest.cast("int").alias("n_shops"),
        "idle_days",
    )
    totals = ops.totals_on(
        counts, "min_gap_days", sequence(lit(lowest), lit(highest), lit(1))
    )
    desc_window = Window.orderBy(desc("min_gap_days"))
    return totals.withColumns(
        {
            name: F.sum(name).over(desc_window)
            for name in ("n_closures", "n_shops", "idle_days")
        }
    )


def longest_closures_per_region(
    spark: SparkSession, source: str, *, top: int = 10, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Return the ``top`` longest closures per region. Shops with an unknown region are ranked as one group.

    Spark applies the rank limit within each task before the shuffle, so no task receives a whole region.
    """
    rank_window = Window.partitionBy("region_name").orderBy(
        desc("idle_days"), "closed_from", "shop_id"
    )
    closures = closed_periods(spark, source, min_gap_days=min_gap_days)
    return (
        closures.join(
            read_shop_districts(spark, source, "region_name"), "shop_id", "left"
        )
        .select(
            "region_name",
            row_number().over(rank_window).alias("rank_no"),
            *closures.columns
        )
        .filter(col("rank_no") <= top)
    )


def closure_length_distribution(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Compute closure counts and the exact median, 90th percentile, maximum and mean duration per shop format."""
    is_first = row_number().over(Window.partitionBy(*SHOP).orderBy("closed_from")) == 1
    closures = closed_periods(spark, source, min_gap_days=min_gap_days).withColumn(
        "is_first", is_first
    )
    histogram = ops.ranked_histogram(
        with_shop_format(closures, source),
        ["shop_format"],
        "idle_days",
        count_if("is_first").alias("n_shops"),
    )
    return histogram.groupBy("shop_format").agg(
        F.sum("frequency").alias("n_closures"),
        F.sum("n_shops").alias("n_shops"),
        ops.quantile("idle_days", 500).alias("median_days"),
        ops.quantile("idle_days", 900).alias("p90_days"),
        F.max("idle_days").alias("max_days"),
        (F.sum(col("idle_days") * col("frequency")) / F.sum("frequency")).alias(
            "mean_days"
        ),
    )


def reopening_survival_curve(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the probability that a shop is still closed after a given gap.

    Shops inactive at the end of the log are right-censored: they count as at risk while observed, never as reopened.
    """
    spells = ops.activity_spells(
        read_activity(spark, source), min_gap_days=min_gap_days
    )
    log_end = spells.agg(F.max("last_day")).scalar()
    next_start = lead("first_day").over(Window.partitionBy(*SHOP).orderBy("first_day"))
    # One row per gap length in days, so the date range bounds the size of the two unpartitioned windows below.
    gap_counts = (
        spells.withColumn("resumed", next_start)
        .withColumn("gap_days", datediff(coalesce("resumed", log_end), "last_day"))
        .groupBy("gap_days")
        .agg(count("*").alias("n_ended"), count("resumed").alias("n_reopened"))
    )
    at_risk = F.sum("n_ended").over(Window.orderBy(desc("gap_days")))
    conditional_survival = 1 - col("n_reopened") / col("n_at_risk")
    return (
        gap_counts.select("gap_days", at_risk.alias("n_at_risk"), "n_reopened")
        .filter(col("n_reopened") > 0)
        .withColumn(
            "still_closed",
            product(conditional_survival).over(Window.orderBy("gap_days")),
        )
    )
