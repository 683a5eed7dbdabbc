"""Forecast daily volumes with one small seasonal model per shop, fitted for all shops at once by aggregation."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
)

from tradespan.functions.dates import DateRange
from tradespan.functions.values import safe_divide, total
from tradespan.plans.volume import read_daily_volume
from tradespan.workspace import materialize

_HORIZON_DAYS = 28

# Half-life, in days, of the exponential weights used for each shop's weekday baseline.
_BASELINE_HALF_LIFE = 42

# Candidate half-lives, in days. Listed longest first so that ties go to the smoothest model.
_HALF_LIVES = (28, 14, 7, 4, 2)


def daily_volume_forecast(
    spark: SparkSession, source: str, *, start: dt.date = dt.date(2023, 2, 1)
) -> DataFrame:
    """Return four weeks of ``forecast`` and ``actual`` daily volume for each shop active in the preceding four weeks.

    The forecast is the shop's weekday baseline, scaled by the ratio of recent volume to baseline volume. Both are
    exponentially weighted means over the shop's full history: the baseline decays slowly, while the ratio uses the
    half-life that performs best in a backtest on the four weeks before ``start``.
    """
    horizon = DateRange.starting(start, _HORIZON_DAYS)
    daily = materialize(
        read_daily_volume(spark, source).filter(col("trans_date") <= horizon.last)
    )
    forecasts = _fit_forecasts(
        daily,
        start,
        {
            "forecast": _select_best_half_life(
                daily, start - dt.timedelta(_HORIZON_DAYS)
            )
        },
    )
    active_shops = (
        daily.filter(DateRange.before(start, _HORIZON_DAYS).contains("trans_date"))
        .select("shop_id")
        .distinct()
    )
    return (
        active_shops.withColumn("trans_date", explode(horizon.as_array()))
        .withColumn("phase", _weekday_phase(start))
        .join(forecasts, ["shop_id", "phase"], "left")
        .join(
            daily.filter(col("trans_date") >= start), ["shop_id", "trans_date"], "left"
        )
        .select(
            "shop_id",
            col("trans_date").alias("forecast_day"),
            "forecast",
            col("n_trans").alias("actual"),
        )
        .fillna(0, ["forecast", "actual"])
    )


def _fit_forecasts(
    daily: DataFrame, origin: dt.date, half_lives: Mapping[str, int]
) -> DataFrame:
    """Fit forecasts per shop and trading weekday (``phase``) on data before ``origin``, one column per half-life."""
    age = _age_in_days(origin)
    decays = {name: 0.5 ** (1 / half_life) for name, half_life in half_lives.items()}
    baseline_decay = 0.5 ** (1 / _BASELINE_HALF_LIFE)
    decay_by_column = {"sold": baseline_decay, **decays}
    weighted_sums = (
        F.sum(col("n_trans") * F.pow(decay, age)).alias(name)
        for name, decay in decay_by_column.items()
    )
    shop_window = Window.partitionBy("shop_id")
    # Inactive days after a shop's first sale count as zeros. Their count and weights are closed-form, so need no rows.
    weekday_stats = (
        daily.filter((col("trans_date") < origin) & (col("n_trans") > 0))
        .groupBy("shop_id", _weekday_phase(origin).alias("phase"))
        .agg(F.max(age).alias("oldest"), *weighted_sums)
        .withColumn(
            "n_weeks", floor((F.max("oldest").over(shop_window) - col("phase")) / 7) + 1
        )
    )

    def sum_weekday_weights(decay: float) -> Column:
        return F.pow(decay, "phase") * (1 - F.pow(decay**7, "n_weeks")) / (1 - decay**7)

    baseline = col("sold") / sum_weekday_weights(baseline_decay)

    def compute_level(name: str, decay: float) -> Column:
        return safe_divide(
            F.sum(name).over(shop_window),
            F.sum(baseline * sum_weekday_weights(decay)).over(shop_window),
        )

    forecasts = (
        (baseline * compute_level(name, decay)).alias(name)
        for name, decay in decays.items()
    )
    return weekday_stats.select("shop_id", "phase", *forecasts)


def _select_best_half_life(daily: DataFrame, origin: dt.date) -> int:
    """Return the half-life with the lowest total absolute error over the four weeks starting at ``origin``."""
    candidates = {f"forecast_{half_life}": half_life for half_life in _HALF_LIVES}
    # Weekdays without a forecast add the same error to every candidate, so they can be excluded.
    dates = [
        date_add(lit(origin), last_day - col("phase"))
        for last_day in range(6, _HORIZON_DAYS, 7)
    ]
    errors = (
        _fit_forecasts(daily, origin, candidates)
        .withColumn("trans_date", explode(array(*dates)))
        .join(
            daily.filter(col("trans_date") >= origin), ["shop_id", "trans_date"], "left"
        )
        .agg(
            *(
                total(F.abs(col(name) - coalesce("n_trans", lit(0)))).alias(name)
                for name in candidates
            )
        )
        .first()
    )
    return candidates[min(candidates, key=lambda name: round(errors[name]))]


def _age_in_days(origin: dt.date) -> Column:
    """Return the number of days from ``trans_date`` to the day before ``origin``."""
    return datediff(lit(origin), "trans_date") - 1


def _weekday_phase(origin: dt.date) -> Column:
    """Return the weekday index (0-6) of ``trans_date``, counting backwards from the day before ``origin``."""
    return pmod(_age_in_days(origin), 7)
