"""Point-in-time and incremental status histories.

A *spell* is a maximal interval of activity without a long gap. Spells are the open periods, and the days between them
are the closed periods. New activity can only extend or merge existing spells, so they are the only state needed to
update a history incrementally.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    when,
)

from tradespan.functions.dates import date_array, start_of_day
from tradespan.functions.values import period_struct
from tradespan.operators.blocks import day_blocks
from tradespan.operators.intervals import merge_spans
from tradespan.rules import (
    CLOSED,
    END_OF_TIME,
    MIN_GAP_DAYS,
    OPEN,
    PERIOD_COLUMNS,
    SHOP,
    TRADING_DAY_COLUMN,
)


def activity_spells(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return one row per spell, with ``first_day``, ``last_day`` and the number of ``active_days``."""
    return merge_spans(
        day_blocks(activity, keys, date, min_gap_days),
        keys,
        min_gap_days,
        sums=["active_days"],
    )


def spell_periods(
    spells: DataFrame,
    keys: Sequence[str] = SHOP,
    *,
    silent_since: dt.date | None = None,
    sums: Sequence[str] = ()
) -> DataFrame:
    """Convert spells to open and closed periods, with the ``last_active`` day of each open period.

    The last spell is open-ended unless it ended on or before ``silent_since``. The columns in ``sums`` are copied to
    open periods and set to 0 for closed periods.
    """
    spells = spells.withColumn(
        "resumed",
        lead("first_day").over(Window.partitionBy(*keys).orderBy("first_day")),
    )
    has_ended = col("resumed").isNotNull()
    if silent_since is not None:
        has_ended |= col("last_day") <= silent_since
    open_until = when(has_ended, col("last_day")).otherwise(END_OF_TIME)
    closed_until = coalesce(date_sub("resumed", 1), lit(END_OF_TIME))
    closed_defaults = [
        lit(None).alias("last_active"),
        *(lit(0).alias(name) for name in sums),
    ]
    open_row = period_struct(
        OPEN, col("first_day"), open_until, col("last_day").alias("last_active"), *sums
    )
    closed_row = period_struct(
        CLOSED, date_add("last_day", 1), closed_until, *closed_defaults
    )
    return spells.select(
        *keys,
        inline(when(has_ended, array(open_row, closed_row)).otherwise(array(open_row)))
    )


def history_as_of(
    activity: DataFrame,
    as_of: dt.date,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Build the history up to ``as_of``. Entities inactive for ``min_gap_days`` by then end with a closed period."""
    spells = activity_spells(
        activity.filter(col(date).cast("date") <= as_of), keys, date, min_gap_days
    )
    return spell_periods(
        spells, keys, silent_since=as_of - dt.timedelta(min_gap_days)
    ).select(*keys, *PERIOD_COLUMNS)


def extend_history(
    history: DataFrame,
    spells: DataFrame,
    keys: Sequence[str] = SHOP,
    min_gap_days: int = MIN_GAP_DAYS,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge new spells, including arbitrarily late-arriving ones, into a history built by ``spell_periods``.

    The original activity log is not needed. The merge is idempotent except for the columns in ``sums``.
    """
    existing = history.filter(col("status") == OPEN).select(
        *keys,
        col("valid_from").alias("first_day"),
        col("last_active").alias("last_day"),
        *sums
    )
    merged = merge_spans(
        existing.unionByName(spells.select(existing.columns)),
        keys,
        min_gap_days,
        sums=sums,
    )
    return spell_periods(merged, keys, sums=sums)


def history_builds(
    activity: DataFrame,
    build_days: Sequence[dt.date],
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    loaded_at: str = "loaded_at",
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Build a history snapshot for each ``build_day`` from the rows loaded before that day.

    A build at ``END_OF_TIME`` includes all rows. The log is scanned once regardless of the number of builds: each row
    is assigned to the first build that includes it, and only the resulting spells are replicated to later builds.
    """
    days = sorted(set(build_days))
    builds = (
        (
            lit(day)
            if day == END_OF_TIME
            else when(col(loaded_at) < start_of_day(day), day)
        )
        for day in days
    )
    with_first_build = activity.withColumn("first_build", coalesce(*builds))
    # Repartition by entity once so that the following windows need no further shuffles.
    blocks = day_blocks(
        with_first_build, [*keys, "first_build"], date, min_gap_days
    ).repartition(*keys)
    spells = (
        merge_spans(blocks, [*keys, "first_build"], min_gap_days)
        .withColumn("build_day", explode(date_array(days)))
        .filter(col("build_day") >= col("first_build"))
    )
    build_keys = [*keys, "build_day"]
    return spell_periods(
        merge_spans(spells, build_keys, min_gap_days), build_keys
    ).select(*build_keys, *PERIOD_COLUMNS)
