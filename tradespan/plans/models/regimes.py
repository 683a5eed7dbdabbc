"""A finer-grained status dimension than open/closed: periods of normal, reduced and no trade."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    floor,
    greatest,
    inline,
    last,
    lead,
    lit,
    log,
    median,
    sqrt,
    struct,
    weekday,
    when,
)

from tradespan import operators as ops
from tradespan.functions.values import safe_divide, total
from tradespan.plans.volume import read_daily_volume
from tradespan.rules import END_OF_TIME, SHOP
from tradespan.workspace import materialize

NORMAL = "normal"
REDUCED = "reduced"
NO_TRADE = "no_trade"

# A level is volume as an integer percentage of baseline, over a centred rolling window (radius in trading days).
_BASELINE_LEVEL = 100
_SMOOTHING_RADIUS = 3

# Levels up to this quantile count as normal variation. It is estimated from a histogram with 1% wide bins.
_NORMAL_QUANTILE_PER_MILLE = 990
_BIN_RATIO = 1.01

# A shortfall is significant only if it exceeds this many standard deviations of a Poisson count.
_SIGNIFICANCE = 3

# A pause is a gap of over a week that is also at least this multiple of the shop's median gap.
_MIN_PAUSE_DAYS = 8
_PAUSE_MULTIPLE = 6


def volume_regime_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return each shop's contiguous periods of normal, reduced and no trade, starting at its first sale.

    Each shop is compared with its own median trading gap and its own baseline volume per weekday. The threshold for
    reduced trade is estimated across all shops. Each period includes its ``trading_days``, its ``volume`` and its
    volume relative to baseline.
    """
    daily_levels = materialize(_compute_daily_levels(read_daily_volume(spark, source)))
    timeline = _add_pause_events(
        _with_regime(daily_levels, _estimate_reduced_threshold(daily_levels))
    )
    return (
        ops.status_streaks(timeline, SHOP, "trans_date", "regime")
        .groupBy("shop_id", "streak", "regime")
        .agg(
            F.min("trans_date").alias("valid_from"),
            F.max(coalesce(date_sub("next_date", 1), lit(END_OF_TIME))).alias(
                "valid_to"
            ),
            count("n_trans").alias("trading_days"),
            total("n_trans").alias("volume"),
            coalesce(safe_divide(F.sum("n_trans"), F.sum("usual")), lit(0.0)).alias(
                "relative_volume"
            ),
        )
        .drop("streak")
    )


def _compute_daily_levels(daily_volume: DataFrame) -> DataFrame:
    """Return the days with sales, adding the baseline volume (``usual``), the ``level`` and the pause threshold."""
    shop_window = Window.partitionBy(*SHOP).orderBy("trans_date")
    rolling_window = shop_window.rowsBetween(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS)
    actual = col("sold")
    expected = col("expected")
    median_gap = median(datediff("next_day", "trans_date")).over(
        Window.partitionBy(*SHOP)
    )
    return (
        daily_volume.filter(col("n_trans") > 0)
        .repartition(*SHOP)
        .withColumn(
            "usual",
            median("n_trans").over(Window.partitionBy(*SHOP, weekday("trans_date"))),
        )
        .withColumns(
            {
                "next_day": lead("trans_date").over(shop_window),
                "sold": F.sum("n_trans").over(rolling_window),
                "expected": F.sum("usual").over(rolling_window),
            }
        )
        .withColumns(
            {
                "level": floor(_BASELINE_LEVEL * actual / expected),
                "is_shortfall": expected - actual > _SIGNIFICANCE * sqrt(expected),
                "pause_days": greatest(
                    _PAUSE_MULTIPLE * median_gap, lit(_MIN_PAUSE_DAYS)
                ),
            }
        )
        .drop("sold", "expected")
    )


def _estimate_reduced_threshold(daily_levels: DataFrame) -> float:
    """Estimate the level below which trade is classified as reduced.

    Seasonality and noise move volume in both directions, whereas downturns only lower it. The upper tail of the
    distribution is therefore mirrored to estimate the lower bound of normal variation.
    """
    bins = daily_levels.select(
        floor(log(_BIN_RATIO, (col("level") + 0.5) / _BASELINE_LEVEL)).alias("bin")
    )
    upper_bin = (
        ops.ranked_histogram(bins, [], "bin")
        .agg(ops.quantile("bin", _NORMAL_QUANTILE_PER_MILLE))
        .first()[0]
    )
    return _BASELINE_LEVEL / _BIN_RATIO ** max(upper_bin or 0, 0)


def _with_regime(daily_levels: DataFrame, threshold: float) -> DataFrame:
    """Add the ``regime`` column, using hysteresis to avoid flapping.

    Trade is reduced from a sustained drop below ``threshold`` until the level recovers halfway to baseline.
    """
    shop_window = Window.partitionBy(*SHOP).orderBy("trans_date")
    is_low = col("is_shortfall") & (col("level") < threshold)
    has_dropped = (
        avg(is_low.cast("int")).over(
            shop_window.rowsBetween(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS)
        )
        > 0.5
    )
    has_recovered = col("level") >= (threshold + _BASELINE_LEVEL) / 2
    signals = daily_levels.withColumn(
        "signal", when(has_dropped, True).when(has_recovered, False)
    )
    is_reduced = last("signal", ignorenulls=True).over(shop_window)
    return signals.withColumn("regime", when(is_reduced, REDUCED).otherwise(NORMAL))


def _add_pause_events(daily_regimes: DataFrame) -> DataFrame:
    """Add a no-trade event on the first day of each pause, including pauses still ongoing at the end of the log."""
    log_end = daily_regimes.agg(F.max("trans_date")).scalar()
    precedes_pause = datediff(coalesce("next_day", log_end), "trans_date") >= col(
        "pause_days"
    )
    sale_event = struct("trans_date", "regime", "n_trans", "usual")
    pause_event = struct(
        date_add("trans_date", 1).alias("trans_date"),
        lit(NO_TRADE).alias("regime"),
        *(lit(None).alias(name) for name in ("n_trans", "usual")),
    )
    events = when(col("pauses"), array(sale_event, pause_event)).otherwise(
        array(sale_event)
    )
    return daily_regimes.withColumn("pauses", precedes_pause).select(
        *SHOP, inline(events)
    )
