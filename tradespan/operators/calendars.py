"""Calendar tables and gap-filled reports with a row for every day or month, including those with no activity."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    quarter,
    sequence,
    trunc,
    year,
)

from tradespan.functions.dates import DateRange, date_array, day_sequence, quarter_label
from tradespan.functions.values import total
from tradespan.operators.intervals import clip, stack_intervals


def quarter_calendar(df: DataFrame, date: str) -> DataFrame:
    """Return the ``quarter`` label and ``q_start`` date of every quarter from the earliest to the latest ``date``."""
    date_bounds = df.agg(F.min(date).alias("first_day"), F.max(date).alias("last_day"))
    return by_quarter(date_bounds).select(
        quarter_label("q_start").alias("quarter"), "q_start"
    )


def by_quarter(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per overlapping quarter, with the quarter's first day as ``q_start``."""
    first_quarter, last_quarter = (
        year(column) * 4 + quarter(column) for column in ("first_day", "last_day")
    )
    return (
        intervals.withColumn(
            "_quarters", explode(sequence(lit(0), last_quarter - first_quarter))
        )
        .withColumn(
            "q_start", add_months(trunc("first_day", "quarter"), col("_quarters") * 3)
        )
        .drop("_quarters")
    )


def totals_on(df: DataFrame, key: str, key_values: list[dt.date] | Column) -> DataFrame:
    """Sum the other columns by ``key``, ensuring a row for each of ``key_values`` (an array column or date list)."""
    key_values = (
        key_values if isinstance(key_values, Column) else date_array(key_values)
    )
    spine = df.sparkSession.range(1, numPartitions=1).select(
        explode(key_values).alias(key)
    )
    sums = [total(name).alias(name) for name in df.columns if name != key]
    return df.unionByName(spine, allowMissingColumns=True).groupBy(key).agg(*sums)


def counts_on(
    df: DataFrame, key: str, key_values: list[dt.date], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition by ``key``, ensuring a row for each of ``key_values``."""
    return totals_on(
        df.select(
            key, *(cond.cast("int").alias(name) for name, cond in conditions.items())
        ),
        key,
        key_values,
    )


def daily_counts(
    intervals: DataFrame, date_range: DateRange, conditions: Mapping[str, Column]
) -> DataFrame:
    """For every ``report_day`` in ``date_range``, count the intervals that cover it and match each condition.

    Only the aggregated segments are exploded into days, never the individual intervals.
    """
    segments = stack_intervals(clip(intervals, date_range), [], conditions)
    daily_rows = segments.select(
        explode(day_sequence("first_day", "last_day")).alias("report_day"), *conditions
    )
    return totals_on(daily_rows, "report_day", date_range.as_array())
