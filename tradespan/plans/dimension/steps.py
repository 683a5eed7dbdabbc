"""Intermediate steps of the dimension build, exposed as jobs for tracing how a period was derived."""

from pyspark.sql import DataFrame, SparkSession

from tradespan import operators as ops
from tradespan.rules import MIN_GAP_DAYS, SHOP
from tradespan.sources.inputs import read_activity, read_table


def activity_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return each activity row with the date of the shop's previous row and the gap in days."""
    return ops.activity_gaps(read_activity(spark, source))


def closed_periods(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Return each closure with its start date, end date and duration."""
    return ops.closed_periods(read_activity(spark, source), min_gap_days=min_gap_days)


def status_timeline(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Build a timeline with an open event for each activity row and a closed event at the start of each closure."""
    return ops.status_timeline(read_activity(spark, source), min_gap_days=min_gap_days)


def status_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Number each shop's consecutive runs of the same status in the managers' status reports."""
    return ops.status_streaks(_reported_timeline(spark, source), SHOP, "effective_date")


def collapse_to_scd2(spark: SparkSession, source: str) -> DataFrame:
    """Collapse the managers' status reports into contiguous SCD Type 2 periods."""
    return ops.collapse_to_scd2(
        _reported_timeline(spark, source), SHOP, "effective_date"
    )


def _reported_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate status reports, keeping the latest for each shop and effective date."""
    reports = ops.dated_rows(
        read_table(spark, source, "status_reports"), date="effective_date"
    )
    return ops.latest_rows(
        reports, ["shop_id", "effective_date"], ["reported_at", "report_id"], ["status"]
    )
