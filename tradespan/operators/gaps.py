"""Compute gaps between active days and derive closures from long gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tradespan.functions.masks import bits_below, highest_bit
from tradespan.functions.values import named
from tradespan.operators.blocks import (
    dated_rows,
    day_blocks,
    last_active_before,
    start_of_block,
    unpack_days,
    with_previous_day,
)
from tradespan.operators.skew import Lookup, lookup_join, repeat_rows
from tradespan.rules import END_OF_TIME, MIN_GAP_DAYS, SHOP, TRADING_DAY_COLUMN
from tradespan.workspace import materialize

_ROWS_PER_LANE = 1_000_000


def day_gaps(
    blocks: DataFrame, keys: Sequence[str] = SHOP, date: str = TRADING_DAY_COLUMN
) -> DataFrame:
    """Return one row per entity and active day, with ``prev_date`` and ``gap_days`` (both null on its first day).

    Only the blocks are shuffled and sorted. Within a block, the previous day is read from the bitmask.
    """
    prev_date = coalesce(last_active_before(date), "previous_day")
    days = unpack_days(with_previous_day(blocks, keys), date).select(
        *keys, date, prev_date.alias("prev_date")
    )
    return days.withColumn("gap_days", datediff(date, "prev_date"))


def activity_gaps(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``prev_date`` (the date of the entity's previous row) and ``gap_days`` to every activity row.

    Rows on the same day are sorted by the columns in ``order``, nulls last, and all but the first have a gap of 0.
    No single task sorts all the rows of a hot key. A log with only key and date columns is scanned once: its rows are
    counted per day and then regenerated in parallel.
    """
    rows = dated_rows(activity, keys, date)
    if len(rows.columns) > len(keys) + 1:
        return _join_gaps_to_rows(
            _build_blocks(rows, keys, date, MIN_GAP_DAYS),
            rows,
            keys,
            date,
            order,
            MIN_GAP_DAYS,
        )
    first_row = (col("_prev_date"), lit(1))
    duplicates = (col(date), col("_n_rows") - 1)
    row_groups = (
        struct(prev_date.alias("prev_date"), n.alias("_times"))
        for prev_date, n in (first_row, duplicates)
    )
    row_counts = _days(rows, keys, date).select(*keys, date, inline(array(*row_groups)))
    return repeat_rows(row_counts, "_times").withColumn(
        "gap_days", datediff(date, "prev_date")
    )


def activity_facts(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    order: Sequence[str] = (),
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return ``activity_gaps`` with the ``valid_from`` and ``valid_to`` of the open period containing each row."""
    rows = dated_rows(activity, keys, date)
    window = Window.partitionBy(*keys).orderBy("block_start")
    start_date = when(
        datediff("first_day", "previous_day") < min_gap_days, None
    ).otherwise(col("first_day"))
    end_date = when(
        datediff(lead("first_day").over(window), "last_day") >= min_gap_days,
        col("last_day"),
    )
    period_end = F.max("valid_to").over(Window.partitionBy(*keys, "valid_from"))
    blocks = (
        _build_blocks(rows, keys, date, min_gap_days)
        .withColumns(
            {"valid_from": F.max(start_date).over(window), "valid_to": end_date}
        )
        .withColumn("valid_to", coalesce(period_end, lit(END_OF_TIME)))
    )
    return _join_gaps_to_rows(
        blocks, rows, keys, date, order, min_gap_days, "valid_from", "valid_to"
    )


def closed_periods(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return one row per closure, with ``closed_from``, ``closed_to`` and its length in ``idle_days``.

    A closure covers the days strictly between two consecutive active days at least ``min_gap_days`` apart.
    """
    gap = datediff("first_day", "previous_day")
    return (
        with_previous_day(day_blocks(activity, keys, date, min_gap_days), keys)
        .filter(gap >= min_gap_days)
        .select(
            *keys,
            date_add("previous_day", 1).alias("closed_from"),
            date_sub("first_day", 1).alias("closed_to"),
            (gap - 1).alias("idle_days"),
        )
    )


def _days(rows: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Return each entity's active days with the row count (``_n_rows``) and previous active day (``_prev_date``)."""
    daily_counts = rows.groupBy(*keys, date).agg(count("*").alias("_n_rows"))
    return daily_counts.withColumn(
        "_prev_date", lag(date).over(Window.partitionBy(*keys).orderBy(date))
    )


def _build_blocks(
    rows: DataFrame, keys: Sequence[str], date: str, min_gap_days: int
) -> DataFrame:
    """Build each entity's day blocks with ``previous_day`` and the number of salt buckets needed (``_lanes``)."""
    n_salts = ceil(count("*") / _ROWS_PER_LANE).alias("_lanes")
    return with_previous_day(
        day_blocks(rows, keys, date, min_gap_days, [n_salts]), keys
    )


def _join_gaps_to_rows(
    blocks: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    date: str,
    order: Sequence[str],
    min_gap_days: int,
    *extra_cols: str,
) -> DataFrame:
    """Assign each day's gap to its first row, and join each block's ``extra_cols`` to all its rows.

    The rows are shuffled and sorted once, by block. Skewed blocks are salted by day and sort key, and store the
    minimum sort key of each day. Rows tied for the minimum share a salt bucket, where one is selected as the first.
    """
    block = [*keys, "_block"]
    partition_keys = [*keys, "_block", "_lane"]
    # Rename the block columns to avoid collisions with columns in the activity log.
    renames = {
        "block_start": "_block",
        "day_mask": "_day_mask",
        "previous_day": "_prev_date",
    }
    blocks = materialize(
        blocks.select(*keys, *renames, "_lanes", *extra_cols).withColumnsRenamed(
            renames
        )
    )
    hot_blocks = Lookup.of(blocks.filter("_lanes > 1").select(*block, "_lanes"))
    base = rows.drop("prev_date", "gap_days", *extra_cols)
    keyed_rows = base.withColumn("_block", start_of_block(date, min_gap_days))
    is_first = col("_leads_lane")
    if hot_blocks.is_empty():
        bucketed_rows, partition_keys = keyed_rows, block
    else:
        salt = pmod(xxhash64(date, _sort_key(order)), coalesce("_lanes", lit(1)))
        bucketed_rows = (
            lookup_join(keyed_rows, hot_blocks, block, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )
        min_sort_keys = _first_sort_keys(
            lookup_join(keyed_rows, hot_blocks, block, "left_semi"), block, date, order
        )
        all_salts = explode(sequence(lit(0), col("_lanes") - 1))
        blocks = blocks.join(min_sort_keys, block, "left").withColumn(
            "_lane", all_salts
        )
        is_first &= (col("_lanes") == 1) | (
            _sort_key(order) == col("_first")[col(date)]
        )
    window = Window.partitionBy(*partition_keys).orderBy(
        date, *(named(name).asc_nulls_last() for name in order)
    )
    earlier_days_mask = bits_below(col("_day_mask"), datediff(date, "_block"))
    previous_day = coalesce(
        date_add("_block", highest_bit(earlier_days_mask)), "_prev_date"
    )
    return (
        bucketed_rows.withColumn(
            "_leads_lane", ~lag(date).over(window).eqNullSafe(col(date))
        )
        # The window has already sorted the rows as required for a sort-merge join.
        .join(blocks.hint("merge"), partition_keys)
        .withColumn("prev_date", when(is_first, previous_day).otherwise(col(date)))
        .select(
            *map(named, base.columns),
            "prev_date",
            datediff(date, "prev_date").alias("gap_days"),
            *extra_cols,
        )
    )


def _first_sort_keys(
    rows: DataFrame, block: Sequence[str], date: str, order: Sequence[str]
) -> DataFrame:
    """Return one row per block, with ``_first`` mapping each active day to its minimum sort key."""
    daily_min_keys = rows.groupBy(*block, date).agg(
        F.min(_sort_key(order)).alias("_first")
    )
    min_key_by_day = map_from_entries(collect_list(struct(date, "_first")))
    return materialize(
        daily_min_keys.groupBy(*block).agg(min_key_by_day.alias("_first"))
    )


def _sort_key(order: Sequence[str]) -> Column:
    """Build a sort key from the columns in ``order``, with nulls last."""
    parts = [part for name in order for part in (named(name).isNull(), named(name))]
    return struct(*parts) if parts else lit(True)
