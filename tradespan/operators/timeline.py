"""Build timelines of dated status events and derive runs and periods from them.

Operators that consume a timeline expect one row per entity and date, so deduplicate with ``latest_rows`` or
``distinct`` first. This also limits each window partition to one row per calendar day. Null is a valid status.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tradespan.operators.blocks import dated_rows
from tradespan.operators.gaps import closed_periods
from tradespan.rules import (
    CLOSED,
    END_OF_TIME,
    MIN_GAP_DAYS,
    OPEN,
    SHOP,
    TRADING_DAY_COLUMN,
)


def latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``value_cols`` of each key's latest row by ``order``, deduplicating map-side before the shuffle."""
    latest = df.groupBy(*keys).agg(
        F.max(struct(*dict.fromkeys([*order, *value_cols]))).alias("winner")
    )
    return latest.select(
        *keys, *(col("winner")[name].alias(name) for name in value_cols)
    )


def status_timeline(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return events (``event_date``, ``status``): open for every activity row, closed on each closure's first day."""
    open_events = dated_rows(activity, keys, date).select(
        *keys, col(date).alias("event_date"), lit(OPEN).alias("status")
    )
    closed_events = closed_periods(activity, keys, date, min_gap_days).select(
        *keys, col("closed_from").alias("event_date"), lit(CLOSED).alias("status")
    )
    return open_events.unionByName(closed_events)


def status_changes(
    timeline: DataFrame, keys: Sequence[str], date: str, status: str = "status"
) -> DataFrame:
    """Return each entity's first event and every event whose status differs from the previous one."""
    window = Window.partitionBy(*keys).orderBy(date)
    return (
        timeline.withColumn("_starts", _starts_run(status, window))
        .filter("_starts")
        .drop("_starts")
    )


def status_streaks(
    timeline: DataFrame, keys: Sequence[str], date: str, status: str = "status"
) -> DataFrame:
    """Add ``prev_status``, the zero-based run index ``streak``, the entity's ``max_streak`` and ``next_date``."""
    window = Window.partitionBy(*keys).orderBy(date)
    with_lag_lead = timeline.withColumns(
        {
            "prev_status": lag(status).over(window),
            "next_date": lead(date).over(window),
            "_starts": _starts_run(status, window),
        }
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_lag_lead.select(
        *timeline.columns,
        "prev_status",
        (count_if("_starts").over(window) - 1).alias("streak"),
        (count_if("_starts").over(unbounded_window) - 1).alias("max_streak"),
        "next_date",
    )


def collapse_to_scd2(
    timeline: DataFrame, keys: Sequence[str], date: str, status: str = "status"
) -> DataFrame:
    """Collapse consecutive events with the same status into SCD Type 2 periods.

    Each period ends the day before the next one starts, and the last is open-ended. Duplicate events, such as those
    from ``status_timeline``, are dropped before an entity's events are sorted.
    """
    next_start = lead(date).over(Window.partitionBy(*keys).orderBy(date))
    return status_changes(
        timeline.select(*keys, date, status).distinct(), keys, date, status
    ).select(
        *keys,
        status,
        col(date).alias("valid_from"),
        coalesce(date_sub(next_start, 1), lit(END_OF_TIME)).alias("valid_to"),
    )


def _starts_run(status: str, window: WindowSpec) -> Column:
    return (row_number().over(window) == 1) | ~col(status).eqNullSafe(
        lag(status).over(window)
    )
