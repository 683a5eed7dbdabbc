"""Operators on intervals that may overlap. Both bounds, ``first_day`` and ``last_day``, are inclusive."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tradespan.functions.dates import DateRange, day_bin, day_count
from tradespan.functions.masks import bit_mask, highest_bit
from tradespan.operators.skew import salted_join

# Offset that makes every epoch day positive while keeping it small enough for a bitmask.
_DAY_NUMBER_SHIFT = 2**31


def as_intervals(
    df: DataFrame, first: str = "valid_from", last: str = "valid_to"
) -> DataFrame:
    """Rename two date columns to ``first_day`` and ``last_day``, dropping rows with null or reversed bounds."""
    return df.filter(col(first) <= col(last)).withColumnsRenamed(
        {first: "first_day", last: "last_day"}
    )


def clip(intervals: DataFrame, date_range: DateRange) -> DataFrame:
    """Clip intervals to ``date_range``, dropping those entirely outside it."""
    first = greatest("first_day", lit(date_range.first))
    last = least("last_day", lit(date_range.last))
    return intervals.filter(first <= last).withColumns(
        {"first_day": first, "last_day": last}
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    min_gap: int | dt.timedelta,
    *,
    first: str = "first_day",
    last: str = "last_day",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans that overlap or are less than ``min_gap`` apart, summing the columns in ``sums``.

    The gap is a number of days between dates, or a ``timedelta`` between timestamps. Each key is sorted in a single
    window partition, so raw events should be aggregated into spans first.
    """
    window = Window.partitionBy(*keys).orderBy(first)
    prev_max_end = F.max(last).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "_start",
            when(col(first) < prev_max_end + min_gap, None).otherwise(col(first)),
        )
        .withColumn("_start", F.max("_start").over(window))
        .groupBy(*keys, col("_start").alias(first))
        .agg(F.max(last).alias(last), *(F.sum(name).alias(name) for name in sums))
    )


def join_adjacent(
    intervals: DataFrame,
    keys: Sequence[str],
    first: str = "first_day",
    last: str = "last_day",
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals."""
    return merge_spans(intervals, keys, 2, first=first, last=last)


def stack_intervals(
    intervals: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Split each key's intervals into disjoint segments and count the covering intervals that match each condition.

    ``conditions`` maps output columns to predicates. This is a sweep line: each interval becomes a +1 and a -1 delta.
    Deltas are summed per day before the running sum, so a window partition holds at most one row per calendar day.
    """
    deltas = array(
        struct(col("first_day").alias("_day"), lit(1).alias("_step")),
        struct(date_add("last_day", 1).alias("_day"), lit(-1).alias("_step")),
    )
    daily_deltas = (
        intervals.select("*", inline(deltas))
        .groupBy(*keys, "_day")
        .agg(
            *(
                F.sum(when(cond, col("_step")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    window = Window.partitionBy(*keys).orderBy("_day")
    return daily_deltas.select(
        *keys,
        col("_day").alias("first_day"),
        date_sub(lead("_day").over(window), 1).alias("last_day"),
        *(F.sum(name).over(window).alias(name) for name in conditions),
    ).filter(col("last_day").isNotNull())


def resolve_overlaps(
    intervals: DataFrame, keys: Sequence[str], rank: Column
) -> DataFrame:
    """Split each key's intervals into disjoint segments, with the highest ``rank`` covering each one as ``winner``.

    Uncovered days are omitted. To avoid pairwise comparisons, the calendar is recursively bisected, as in a centred
    interval tree, and each interval is assigned the ``level`` of the first split point it crosses. Intervals crossing
    the same split point are nested on either side of it, so the highest rank covering a day is a running maximum
    towards that point, and each day needs only one split point per level. After the first aggregation, a key has at
    most one row per day and level.
    """
    first, last = (
        unix_date(name) + lit(_DAY_NUMBER_SHIFT) for name in ("first_day", "last_day")
    )
    events = array(
        struct(first.alias("day"), rank.alias("rank"), lit(True).alias("is_boundary")),
        struct(last.alias("day"), rank.alias("rank"), lit(False).alias("is_boundary")),
        struct(
            (last + 1).alias("day"),
            lit(None).alias("rank"),
            lit(True).alias("is_boundary"),
        ),
    )
    endpoints = (
        intervals.select(
            *keys,
            highest_bit(first.bitwiseXOR(last).bitwiseOR(1)).alias("own_level"),
            inline(events),
        )
        .groupBy(*keys, "own_level", "day")
        .agg(F.max("rank").alias("rank"), F.max("is_boundary").alias("is_boundary"))
        .withColumn("levels", collect_set("own_level").over(Window.partitionBy(*keys)))
        .withColumn(
            "level",
            explode(
                when(col("is_boundary"), col("levels")).otherwise(array("own_level"))
            ),
        )
        .withColumn("half", floor(col("day") / bit_mask(col("level"))))
    )
    scan_order = when(col("half") % 2 == 0, col("day")).otherwise(-col("day"))
    level_max_rank = F.max(when(col("level") == col("own_level"), col("rank"))).over(
        Window.partitionBy(*keys, "level", "half").orderBy(scan_order)
    )
    next_boundary = lead("first_day").over(
        Window.partitionBy(*keys).orderBy("first_day")
    )
    return (
        endpoints.withColumn("winner", level_max_rank)
        .filter("is_boundary")
        .groupBy(
            *keys,
            date_from_unix_date(col("day") - _DAY_NUMBER_SHIFT).alias("first_day"),
        )
        .agg(F.max("winner").alias("winner"))
        .select(
            *keys, "first_day", date_sub(next_boundary, 1).alias("last_day"), "winner"
        )
        .filter(col("winner").isNotNull())
    )


def overlaps(intervals: DataFrame, keys: Sequence[str], bin_days: int) -> DataFrame:
    """Return each key's pairs of distinct overlapping intervals: ``earlier`` and ``later`` structs and ``shared_days``.

    Two intervals overlap if and only if one starts within the other, so each start is joined only to intervals that
    intersect its date bin. With bins no longer than the shortest interval, the cost is proportional to the output size.
    """
    other_cols = [
        name for name in intervals.columns if name not in (*keys, "first_day")
    ]
    interval = struct("first_day", *other_cols)
    first_bin = day_bin("first_day", bin_days)
    last_bin = day_bin("last_day", bin_days)
    binned_starts = intervals.select(
        *keys, first_bin.alias("_bin"), interval.alias("later")
    )
    covered_bins = explode(sequence(first_bin, last_bin))
    binned_intervals = intervals.select(
        *keys, covered_bins.alias("_bin"), interval.alias("earlier")
    )
    starts_within = (col("earlier") < col("later")) & (
        col("later.first_day") <= col("earlier.last_day")
    )
    shared_days = day_count(
        "later.first_day", least("earlier.last_day", "later.last_day")
    )
    pairs = salted_join(
        binned_starts, binned_intervals, [*keys, "_bin"], where=starts_within
    )
    return pairs.select(*keys, "earlier", "later", shared_days.alias("shared_days"))
