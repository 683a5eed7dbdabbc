"""Aggregate an activity log into bitmasks of active days per entity.

The log is never sorted. It is aggregated into *blocks*: one row per entity and date bucket of up to 32 days, with one
bit set per active day. Map-side partial aggregation handles skew: even an entity with a third of the log shuffles only
about a dozen rows per year and task, and downstream per-entity windows are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    unix_date,
)

from tradespan.functions.dates import EPOCH
from tradespan.functions.masks import (
    MASK_BITS,
    bit_mask,
    bits_below,
    highest_bit,
    lowest_bit,
)
from tradespan.rules import MIN_GAP_DAYS, SHOP, TRADING_DAY_COLUMN


def check_threshold(min_gap_days: int) -> None:
    """Require an integer threshold of at least 2. Lower values would create empty closures between consecutive days."""
    if not isinstance(min_gap_days, int) or min_gap_days < 2:
        raise ValueError(
            f"min_gap_days must be a whole number of at least 2, not {min_gap_days!r}"
        )


def dated_rows(
    activity: DataFrame, keys: Sequence[str] = SHOP, date: str = TRADING_DAY_COLUMN
) -> DataFrame:
    """Drop rows with a null key or date. Timestamps in the ``date`` column are truncated to dates."""
    if isinstance(keys, str):
        raise TypeError(f"keys must be a list of column names, such as [{keys!r}]")
    df = activity.withColumn(date, col(date).cast("date"))
    for column in (*keys, date):
        df = df.filter(col(column).isNotNull())
    return df


def start_of_block(date: str, min_gap_days: int = MIN_GAP_DAYS) -> Column:
    """Return the ``block_start`` of the block containing ``date``."""
    # The fallback is never used; it only marks the column as non-nullable. Otherwise Spark infers a null filter for
    # some consumers of the blocks but not others, which prevents them from reusing a single scan of the log.
    return coalesce(date_sub(date, _offset_in_block(date, min_gap_days)), lit(EPOCH))


def day_blocks(
    activity: DataFrame,
    keys: Sequence[str] = SHOP,
    date: str = TRADING_DAY_COLUMN,
    min_gap_days: int = MIN_GAP_DAYS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate activity into one row per entity and active block.

    Each row has ``block_start``, ``day_mask``, ``first_day``, ``last_day`` and ``active_days``, plus any ``extra_aggs``
    computed over the block's rows. Days within a block are less than ``min_gap_days`` apart, so gaps of that length
    occur only between blocks.
    """
    check_threshold(min_gap_days)
    block_start = start_of_block(date, min_gap_days).alias("block_start")
    day_mask = bit_or(bit_mask(_offset_in_block(date, min_gap_days))).alias("day_mask")
    return _with_block_stats(
        dated_rows(activity, keys, date)
        .groupBy(*keys, block_start)
        .agg(day_mask, *extra_aggs)
    )


def unite_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up blocks to coarser ``keys``. A group is active on a day if any of its members is."""
    return _with_block_stats(
        blocks.groupBy(*keys, "block_start").agg(bit_or("day_mask").alias("day_mask"))
    )


def amend_blocks(
    blocks: DataFrame, added: DataFrame, removed: DataFrame, keys: Sequence[str] = SHOP
) -> DataFrame:
    """Merge ``added`` days into ``blocks``, then clear ``removed`` days. All must use the same ``min_gap_days``."""
    block_keys = [*keys, "block_start"]
    active_masks = blocks.unionByName(added).select(
        *block_keys, "day_mask", lit(0).alias("removed")
    )
    removed_masks = removed.select(
        *block_keys, lit(0).alias("day_mask"), col("day_mask").alias("removed")
    )
    remaining_mask = bit_or("day_mask").bitwiseAND(bitwise_not(bit_or("removed")))
    masks = (
        active_masks.unionByName(removed_masks)
        .groupBy(*block_keys)
        .agg(remaining_mask.alias("day_mask"))
    )
    return _with_block_stats(masks.filter(col("day_mask") != 0))


def unpack_days(blocks: DataFrame, date: str = TRADING_DAY_COLUMN) -> DataFrame:
    """Explode each block into one row per active day, stored in the ``date`` column."""
    mask = col("day_mask")
    return (
        blocks.withColumn(
            "_offset", explode(sequence(lowest_bit(mask), highest_bit(mask)))
        )
        .filter(bit_get(mask, col("_offset")) == 1)
        .withColumn(date, date_add("block_start", "_offset"))
        .drop("_offset")
    )


def last_active_before(day: Column | str) -> Column:
    """Return the block's latest active day before ``day``, or null if there is none."""
    return date_add("block_start", highest_bit(_mask_before(day)))


def active_days_within(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the block's active days between ``start_date`` and ``end_date``, inclusive."""
    return bit_count(_mask_before(date_add(end_date, 1))) - bit_count(
        _mask_before(start_date)
    )


def with_previous_day(blocks: DataFrame, keys: Sequence[str] = SHOP) -> DataFrame:
    """Add ``previous_day``: the entity's last active day before the block, or null for its first block."""
    return blocks.withColumn(
        "previous_day",
        lag("last_day").over(Window.partitionBy(*keys).orderBy("block_start")),
    )


def _offset_in_block(date: str, min_gap_days: int) -> Column:
    return pmod(unix_date(date), lit(min(min_gap_days, MASK_BITS)))


def _mask_before(day: Column | str) -> Column:
    return bits_below(col("day_mask"), datediff(day, "block_start"))


def _with_block_stats(masks: DataFrame) -> DataFrame:
    # Derive these from the mask instead of adding aggregates, so all consumers of a log's blocks reuse one shuffle.
    mask = col("day_mask")
    return masks.withColumns(
        {
            "first_day": date_add("block_start", lowest_bit(mask)),
            "last_day": date_add("block_start", highest_bit(mask)),
            "active_days": bit_count(mask).cast("long"),
        }
    )
