"""Counts and quantiles computed from bounded-size sketches and histograms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from tradespan import operators as ops
from tradespan.sources.inputs import read_activity, read_table
from tradespan.sources.register import with_shop_format
from tradespan.sources.stored import store
from tradespan.workspace import new_folder

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

GRAINS = ("month", "quarter", "year")
GAP_QUANTILES_PER_MILLE = (500, 900, 990, 999)


def build_monthly_sketches(activity: DataFrame) -> DataFrame:
    """Compute the row count (``n_rows``) and a HyperLogLog sketch of shop IDs (``shops``) for each ``month``."""
    return (
        ops.dated_rows(activity)
        .groupBy(trunc("trans_date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("shop_id", _HLL_LG_CONFIG_K).alias("shops"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct shop counts per month, quarter and year."""
    return (
        sketches.withColumn("grain", explode(lit(list(GRAINS))))
        .groupBy("grain", expr("trunc(month, grain)").alias("period_start"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("shops")).alias("approx_shops"),
        )
    )


def approx_active_shops(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the number of active shops per month, quarter and year from one stored sketch per month."""
    sketches = build_monthly_sketches(read_activity(spark, source))
    return roll_up_sketches(store(sketches, output or new_folder(spark, "sketches")))


def approx_gap_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute quantiles of the gaps between trading days per shop format, to help choose a gap threshold.

    Gaps are whole numbers of days, so the quantiles are computed exactly from a histogram.
    """
    gaps = with_shop_format(
        ops.day_gaps(ops.day_blocks(read_activity(spark, source))), source
    )
    return (
        ops.ranked_histogram(gaps, ["shop_format"], "gap_days")
        .withColumn("per_mille", explode(lit(list(GAP_QUANTILES_PER_MILLE))))
        .groupBy("shop_format", "per_mille")
        .agg(
            F.sum("frequency").alias("n_gaps"),
            ops.quantile("gap_days", col("per_mille")).alias("gap_days"),
        )
    )


def approx_heavy_shops(
    spark: SparkSession, source: str, *, one_in: int = 100
) -> DataFrame:
    """Find the heavy hitters: shops that account for at least ``1 / one_in`` of all receipts.

    A fixed-size Misra-Gries summary selects candidates with no false negatives. Only the candidates are counted
    individually, which avoids shuffling a count for every shop.
    """
    receipts = read_table(spark, source, "till_receipts", "shop_id").dropna()
    frequent_items = receipts.freqItems(["shop_id"], 1 / (2 * one_in))
    # The broadcast has at most 2 * one_in rows. All other shops are grouped under a null key and count towards the total.
    candidates = broadcast(
        frequent_items.select(explode("shop_id_freqItems").alias("candidate"))
    )
    return (
        receipts.join(candidates, col("shop_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("shop_id"))
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", F.sum("approx_rows").over(Window.partitionBy()))
        .filter(
            col("shop_id").isNotNull()
            & (col("approx_rows") * one_in >= col("total_rows"))
        )
    )
