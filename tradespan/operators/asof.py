"""Point-in-time queries on period tables: as-of joins and entity counts by status."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
)

from tradespan.functions.dates import DateRange, date_array
from tradespan.operators.skew import Lookup, lookup_join
from tradespan.rules import CLOSED, OPEN, REPORT_RANGE, SHOP


def in_force(day: Column) -> Column:
    """Check whether ``day`` is between ``valid_from`` and ``valid_to``, inclusive."""
    return day.between(col("valid_from"), col("valid_to"))


def periods_on(periods: DataFrame, days: list[dt.date], date: str) -> DataFrame:
    """Explode each period into one row per day it covers in the short list ``days``, stored in the ``date`` column."""
    return periods.withColumn(date, explode(date_array(days))).filter(
        in_force(col(date))
    )


def status_as_of(periods: DataFrame, calendar: DataFrame, date: str) -> DataFrame:
    """Join each calendar row to all periods that contain its ``date``.

    The range join is rewritten as an equi-join on year. Periods are exploded only for years present in the calendar,
    so open-ended periods add no extra cost.
    """
    # Safe to broadcast: there are at most 366 distinct days per year, regardless of the calendar's row count.
    days = calendar.select(date, F.year(date).alias("_year")).dropna().distinct()
    years = days.agg(collect_set("_year")).scalar()
    overlapping_years = F.filter(
        "_years", lambda year: year.between(F.year("valid_from"), F.year("valid_to"))
    )
    matches = (
        periods.withColumn("_years", years)
        .withColumn("_year", explode(overlapping_years))
        .join(broadcast(days), "_year")
        .filter(in_force(col(date)))
        .drop("_years", "_year")
    )
    return lookup_join(matches, Lookup.measured(calendar), [date])


def attach_periods(
    facts: DataFrame, history: DataFrame, date: str, keys: Sequence[str] = SHOP
) -> DataFrame:
    """Left join each fact to its entity's period as of the fact's ``date``. Unmatched facts get nulls.

    The history is evaluated eagerly, because its size determines whether to use a broadcast or a salted join.
    """
    return lookup_join(facts, Lookup.of(history), keys, "left", in_force(col(date)))


def entities_with_closures(history: DataFrame, keys: Sequence[str] = SHOP) -> DataFrame:
    """Return a single row with ``n``, the number of entities with at least one closed period."""
    return history.filter(col("status") == CLOSED).agg(count_distinct(*keys).alias("n"))


def open_at_quarter_start(
    history: DataFrame, date_range: DateRange = REPORT_RANGE
) -> DataFrame:
    """Count open entities as ``n`` for each ``q_start`` in ``date_range``. Quarters with a zero count are omitted."""
    open_periods = periods_on(
        history.filter(col("status") == OPEN), date_range.quarter_starts(), "q_start"
    )
    return open_periods.groupBy("q_start").agg(count("*").alias("n"))
