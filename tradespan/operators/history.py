"""Build an SCD Type 2 history of open and closed periods from an activity log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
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

from tradespan.functions.dates import DateRange
from tradespan.functions.masks import lowest_bit, clear_lowest_bit
from tradespan.functions.values import period_struct
from tradespan.operators.blocks import day_blocks, last_active_before, with_previous_day
from tradespan.operators.gaps import day_gaps
from tradespan.operators.quantiles import quantile, ranked_histogram
from tradespan.operators.skew import get_shuffle_partitions
from tradespan.operators.timeline import status_changes
from tradespan.rules import (
    CLOSED,
    END_OF_TIME,
    MIN_GAP_DAYS,
    OPEN,
    PERIOD_COLUMNS,
    SHOP,
    TRADING_DAY_COLUMN,
)


def status_history(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return one row per entity and period, with ``status`` and inclusive ``valid_from`` and ``valid_to`` dates.

    The days between two consecutive active days at least ``min_gap_days`` apart are closed; all other days from
    the first active day onwards are open. Inactivity after the last active day therefore does not count as a closure.
    """
    return block_history(
        day_blocks(activity, keys, date, min_gap_days), keys, min_gap_days
    )


def block_history(
    blocks: DataFrame,
    keys: Sequence[str] = SHOP,
    min_gap_days: int | Column = MIN_GAP_DAYS,
) -> DataFrame:
    """Compute ``status_history`` from day blocks built with a threshold of at most ``min_gap_days``.

    Only blocks that start an open period are used. Each produces that period and, except for the entity's first
    block, the preceding closure.
    """
    open_until = lead("previous_day", default=END_OF_TIME).over(
        Window.partitionBy(*keys).orderBy("block_start")
    )
    closed_period = period_struct(
        CLOSED, date_add("previous_day", 1), date_sub("first_day", 1)
    )
    open_period = period_struct(OPEN, col("first_day"), col("open_until"))
    return (
        with_previous_day(blocks, keys)
        .filter(_starts_open_period(min_gap_days))
        .withColumn("open_until", open_until)
        .select(*keys, inline(array(closed_period, open_period)))
        .filter(col("valid_from").isNotNull())
    )


def daily_states(
    activity: DataFrame,
    date_range: DateRange,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return each entity's ``status``, ``valid_from`` and ``last_active`` for every ``report_day`` in ``date_range``.

    An entity has no rows before its first activity. Each block is exploded into the days up to the next block, so the
    daily rows are never joined, shuffled or sorted.
    """
    window = Window.partitionBy(*keys).orderBy("block_start")
    # Fix the partition count, because AQE would size partitions by the blocks rather than the exploded daily rows.
    blocks = day_blocks(activity, keys, date, min_gap_days).repartition(
        get_shuffle_partitions(activity.sparkSession), *keys
    )
    blocks = with_previous_day(blocks, keys).withColumns(
        {
            "resumed": lead("first_day").over(window),
            "opened": F.max(
                when(_starts_open_period(min_gap_days), col("first_day"))
            ).over(window),
        }
    )
    start_day = unix_date(greatest("first_day", lit(date_range.first)))
    end_day = unix_date(least(date_sub("resumed", 1), lit(date_range.last)))
    daily_rows = blocks.filter(start_day <= end_day).withColumn(
        "_day", explode(sequence(start_day, end_day))
    )
    day = date_from_unix_date("_day")
    is_closed = (day > col("last_day")) & (
        datediff("resumed", "last_day") >= min_gap_days
    )
    return daily_rows.select(
        *keys,
        day.alias("report_day"),
        when(is_closed, CLOSED).otherwise(OPEN).alias("status"),
        when(is_closed, date_add("last_day", 1))
        .otherwise(col("opened"))
        .alias("valid_from"),
        last_active_before(date_add(day, 1)).alias("last_active"),
    )


def adaptive_history(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
    median_multiple: int = 3,
) -> DataFrame:
    """Build a status history with a per-entity gap threshold, ``threshold_days``.

    The threshold is ``median_multiple`` times the entity's median gap, and at least ``min_gap_days``.
    """
    blocks = day_blocks(activity, keys, date, min_gap_days)
    medians = (
        ranked_histogram(day_gaps(blocks, keys, date), keys, "gap_days")
        .groupBy(*keys)
        .agg(quantile("gap_days", 500).alias("median_gap"))
    )
    threshold = greatest(col("median_gap") * median_multiple, lit(min_gap_days))
    blocks = blocks.join(medians, list(keys), "left").withColumn(
        "threshold_days", threshold
    )
    periods = block_history(blocks, [*keys, "threshold_days"], col("threshold_days"))
    return periods.select(*keys, *PERIOD_COLUMNS, "threshold_days")


def gap_labelled_runs(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Group active days into runs, labelling each day that *ends* a long gap as closed and all others as open.

    A run spans its first to its last active day, so inactive days between runs are not covered. The last run is
    open-ended.
    """
    # Only a block's first day can end a long gap, so the label can change only on its first two active days.
    first_event = struct(
        when(datediff("first_day", "previous_day") >= min_gap_days, CLOSED)
        .otherwise(OPEN)
        .alias("status"),
        col("first_day").alias("valid_from"),
        col("previous_day"),
    )
    second_event = struct(
        lit(OPEN).alias("status"),
        date_add("block_start", lowest_bit(clear_lowest_bit(col("day_mask")))).alias(
            "valid_from"
        ),
        col("first_day").alias("previous_day"),
    )
    blocks = with_previous_day(day_blocks(activity, keys, date, min_gap_days), keys)
    events = blocks.select(*keys, inline(array(first_event, second_event))).filter(
        col("valid_from").isNotNull()
    )
    run_end = lead("previous_day", default=END_OF_TIME).over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return (
        status_changes(events, keys, "valid_from")
        .withColumn("valid_to", run_end)
        .select(*keys, *PERIOD_COLUMNS)
    )


def _starts_open_period(min_gap_days: int | Column) -> Column:
    """Return a condition that is true if a block is its entity's first or follows a closure."""
    return col("previous_day").isNull() | (
        datediff("first_day", "previous_day") >= min_gap_days
    )
