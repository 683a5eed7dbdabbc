"""Read, audit and repair the manually maintained table of planned periods, and reconcile it with the activity log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tradespan import operators as ops
from tradespan.functions.dates import DateRange
from tradespan.functions.values import total
from tradespan.plans.dimension.core import shop_history
from tradespan.rules import (
    CLOSED,
    END_OF_TIME,
    MIN_GAP_DAYS,
    OPEN,
    PERIOD_COLUMNS,
    REPORT_RANGE,
    SHOP,
)
from tradespan.sources.inputs import read_table
from tradespan.sources.stored import store
from tradespan.workspace import new_folder

# Period ids are unique, so a window partition for one id range has at most 2**20 rows, even with duplicated periods.
_ID_RANGE_BITS = 20


def audit_periods(periods: DataFrame) -> DataFrame:
    """Validate ``periods`` as an SCD Type 2 dimension, returning one row per ``period_id`` and ``issue``.

    Rows flagged ``incomplete``, ``reversed`` or ``unknown_status`` are excluded from cross-row checks. The rest are
    ordered by start date within each shop and checked for an ``overlap`` with earlier periods, a gap (``hole``) after
    them, the ``same_status`` as the previous period, and a missing current period (``no_current``, on the last row).

    The table is scanned once, and no window partition holds all rows of a shop. Each row starts as a single-row run.
    Runs are then merged hierarchically: by id range, by start date and finally by shop.
    """
    row_issues = _collect_issue_names(_row_issue_conditions())
    runs = periods.select(
        *SHOP,
        "period_id",
        "status",
        "valid_from",
        shiftright("period_id", _ID_RANGE_BITS).alias("id_range"),
        col("valid_to").alias("reach"),
        struct("valid_from", "period_id", "status").alias("last"),
        when((size(row_issues) > 0) | isnull("period_id"), row_issues).alias("issues"),
    )
    for group_keys in (["valid_from", "id_range"], ["valid_from"], []):
        runs = _merge_runs(runs, [*SHOP, *group_keys])
    last_period_issues = _collect_issue_names(
        {"no_current": col("reach") != END_OF_TIME}
    )
    return runs.select(
        when(isnull("issues"), col("last.period_id"))
        .otherwise(col("period_id"))
        .alias("period_id"),
        "shop_id",
        explode(coalesce("issues", last_period_issues)).alias("issue"),
    )


def repair_periods(periods: DataFrame) -> DataFrame:
    """Build a contiguous SCD Type 2 dimension from the valid rows of ``periods``.

    Overlaps are resolved by latest start date, with ties broken by highest ``period_id``. Gaps are forward-filled
    with the preceding status.
    """
    priority = struct("first_day", "period_id", "status")
    segments = ops.resolve_overlaps(
        ops.as_intervals(filter_valid_periods(periods)), SHOP, priority
    )
    return ops.collapse_to_scd2(
        segments.select(*SHOP, "first_day", "winner.status"), SHOP, "first_day"
    )


def filter_valid_periods(periods: DataFrame) -> DataFrame:
    """Return the complete rows with ``valid_from <= valid_to`` and an open or closed status."""
    # Use explicit predicates instead of negating the issue conditions, to allow predicate pushdown.
    has_valid_range = col("valid_from") <= col("valid_to")
    return periods.filter(
        col("shop_id").isNotNull() & col("status").isin(OPEN, CLOSED) & has_valid_range
    )


def read_declared_closures(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid declared closures as intervals."""
    periods = filter_valid_periods(read_table(spark, source, "declared_periods"))
    return ops.as_intervals(periods.filter(col("status") == CLOSED)).drop("status")


def period_table_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report all SCD Type 2 violations in the declared periods."""
    return audit_periods(read_table(spark, source, "declared_periods"))


def period_table_repair(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Repair gaps, overlaps and repeats in the declared periods, quarantining invalid rows in ``unusable_periods``."""
    periods = read_table(spark, source, "declared_periods")
    invalid = periods.withColumn(
        "issues", _collect_issue_names(_row_issue_conditions())
    ).filter(size("issues") > 0)
    store(invalid, f"{output or new_folder(spark, 'repair')}/unusable_periods")
    return repair_periods(periods)


def declared_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw declared periods and their shops by report date and status, including overlapping periods."""
    periods = (
        read_table(spark, source, "declared_periods", *SHOP, *PERIOD_COLUMNS)
        .groupBy(*SHOP, *PERIOD_COLUMNS)
        .count()
    )
    return (
        ops.status_as_of(
            periods, read_table(spark, source, "report_dates"), "report_date"
        )
        .groupBy("date_id", "report_date", "status")
        .agg(
            F.sum("count").alias("n_periods"),
            total("count", col("shop_id").isNotNull()).alias("n_with_shop"),
            count_distinct("shop_id").alias("n_shops"),
        )
    )


def declared_vs_observed_status(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return the intervals in which a shop had an unplanned closure or was open during a planned one."""
    observed = ops.as_intervals(shop_history(spark, source, min_gap_days))
    planned = (
        read_declared_closures(spark, source)
        .withColumn("status", lit("planned"))
        .select(observed.columns)
    )
    status_conditions = {
        status: col("status") == status for status in (OPEN, CLOSED, "planned")
    }
    segments = ops.stack_intervals(
        ops.clip(observed.union(planned), days), SHOP, status_conditions
    )
    is_open, is_closed, is_planned = (col(status) > 0 for status in status_conditions)
    finding = coalesce(
        when(is_closed & ~is_planned, "undeclared_closure"),
        when(is_open & is_planned, "open_while_declared_closed"),
    )
    return ops.join_adjacent(
        segments.withColumn("finding", finding).dropna(subset="finding"),
        ["shop_id", "finding"],
    )


def _row_issue_conditions() -> dict[str, Column]:
    return {
        "incomplete": greatest(
            *(col(name).isNull() for name in (*SHOP, *PERIOD_COLUMNS))
        ),
        "reversed": col("valid_from") > col("valid_to"),
        "unknown_status": ~col("status").isin(OPEN, CLOSED),
    }


def _collect_issue_names(checks: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )


def _merge_runs(runs: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge each group's runs into its first run, and validate the first row of each subsequent run.

    A run is represented by its first row, its maximum end date (``reach``) and its ``last`` row. ``issues`` is null
    until the first row is validated. Rows that pass are dropped; rows that fail are carried forward in separate
    window partitions.
    """
    invalid_row_salt = when(isnotnull("issues"), xxhash64("period_id"))
    group_window = Window.partitionBy(*group_keys, "apart").orderBy(
        "valid_from", "period_id"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = runs.withColumn("apart", invalid_row_salt).withColumns(
        {
            "reached": F.max("reach").over(preceding_window),
            "previous": lag("last").over(group_window),
            "reach": F.max("reach").over(full_window),
            "last": F.max("last").over(full_window),
        }
    )
    checks = {
        "overlap": col("valid_from") <= col("reached"),
        "hole": datediff("valid_from", "reached") > 1,
        "same_status": col("status") == col("previous.status"),
    }
    validated = merged.withColumn(
        "issues",
        coalesce("issues", when(isnotnull("previous"), _collect_issue_names(checks))),
    )
    return validated.filter(isnull("issues") | (size("issues") > 0)).select(
        runs.columns
    )
