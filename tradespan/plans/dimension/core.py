"""The SCD Type 2 dimension of open and closed periods, and the standard reports built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count_distinct, row_number

from tradespan import operators as ops
from tradespan.functions.dates import DateRange
from tradespan.functions.parsing import ISO_DATE
from tradespan.rules import MIN_GAP_DAYS, PERIOD_COLUMNS, PREVIEW_ROWS, REPORT_RANGE
from tradespan.sources.inputs import (
    as_activity,
    read_raw_table,
    read_activity,
    read_table,
)

DIMENSION_ORDER = ("shop_id", "valid_from")


def shop_history(
    spark: SparkSession, source: str, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Build the unsorted shop dimension from the activity table, for use by downstream jobs."""
    return ops.status_history(read_activity(spark, source), min_gap_days=min_gap_days)


def count_shops_that_closed(dimension: DataFrame) -> DataFrame:
    """Return one row with the number of shops that have a closed period in ``dimension``."""
    return ops.entities_with_closures(dimension).toDF("shops_that_had_closed_periods")


def count_open_shops(dimension: DataFrame, days: DateRange = REPORT_RANGE) -> DataFrame:
    """Count the open shops in ``dimension`` at each quarter start, ordered by date."""
    return (
        ops.open_at_quarter_start(dimension, days)
        .toDF("q_start", "num_shops_open")
        .orderBy("q_start")
    )


def first_periods(dimension: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` periods by shop and start date, numbered in ``row_no``."""
    head = dimension.orderBy(*DIMENSION_ORDER).limit(n_rows)
    return head.select(
        row_number().over(Window.orderBy(*DIMENSION_ORDER)).alias("row_no"), "*"
    )


def shop_dimension_from_table(
    spark: SparkSession,
    source: str,
    *,
    table: str = "shop_activity",
    shop_column: str = "shop_id",
    date_column: str = "trans_date",
    date_patterns: Sequence[str] = (ISO_DATE,),
    lenient: bool = False,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Build each shop's open and closed periods from ``table``, ordered by shop and start date."""
    activity = as_activity(
        read_raw_table(spark, source, table),
        shop_column,
        date_column,
        date_patterns,
        lenient,
    )
    # Range partitioning by shop satisfies both the window functions and the final sort, which saves a shuffle.
    blocks = ops.day_blocks(activity, min_gap_days=min_gap_days).repartitionByRange(
        "shop_id"
    )
    return ops.block_history(blocks, min_gap_days=min_gap_days).orderBy(
        *DIMENSION_ORDER
    )


def shops_with_closed_periods(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Count the shops with at least one closed period."""
    closures = ops.closed_periods(
        read_activity(spark, source), min_gap_days=min_gap_days
    )
    return closures.agg(
        count_distinct("shop_id").alias("shops_that_had_closed_periods")
    )


def shops_open_at_quarter_start(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Count the shops that were open on the first day of each quarter."""
    return count_open_shops(shop_history(spark, source, min_gap_days), days)


def dimension_preview(
    spark: SparkSession,
    source: str,
    *,
    n_rows: int = PREVIEW_ROWS,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return the first ``n_rows`` rows of the sorted dimension as a preview."""
    return first_periods(shop_history(spark, source, min_gap_days), n_rows)


def quarter_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return the labelled quarters that the activity log spans, including those without activity."""
    return ops.quarter_calendar(
        ops.dated_rows(read_activity(spark, source)), "trans_date"
    )


def status_as_of(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Look up each shop's period as of every report date. A shop has no period before its first trading day."""
    calendar = read_table(spark, source, "report_dates")
    matches = ops.status_as_of(
        shop_history(spark, source, min_gap_days), calendar, "report_date"
    )
    return matches.select(*calendar.columns, "shop_id", *PERIOD_COLUMNS)


def delivery_status_lookup(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Join each supply delivery to its shop's period as of the delivery date."""
    deliveries = read_table(spark, source, "supply_deliveries")
    return ops.attach_periods(
        deliveries, shop_history(spark, source, min_gap_days), "delivery_date"
    )
