"""Counts of open, closed and trading shops by day, month, area and cohort."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    grouping,
    last_day,
    lead,
    least,
    lit,
    make_date,
    month,
    row_number,
    trunc,
    when,
)

from tradespan import operators as ops
from tradespan.functions.dates import DateRange, quarter_end
from tradespan.functions.values import safe_divide, total
from tradespan.plans.dimension.core import shop_history
from tradespan.plans.volume import read_uploads
from tradespan.rules import CLOSED, MIN_GAP_DAYS, OPEN, REPORT_RANGE, SHOP
from tradespan.sources.inputs import read_activity, read_table
from tradespan.sources.register import read_shop_districts

ROLLING_SPANS = (7, 30, 90)


def open_shops_daily(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Count open shops, closed shops and shops with recorded activity for each day."""
    blocks = ops.day_blocks(read_activity(spark, source), min_gap_days=min_gap_days)
    periods = ops.as_intervals(ops.block_history(blocks, min_gap_days=min_gap_days))
    status_counts = ops.daily_counts(
        periods, days, {"n_open": _has_status(OPEN), "n_closed": _has_status(CLOSED)}
    )
    trading_counts = (
        ops.unpack_days(blocks, "report_day")
        .filter(days.contains("report_day"))
        .groupBy("report_day")
        .agg(count("*").alias("n_trading"))
    )
    return status_counts.join(trading_counts, "report_day", "left").fillna(
        {"n_trading": 0}
    )


def open_shops_on_report_dates(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Count open and closed shops on each date in the reporting calendars, such as fiscal quarter starts."""
    periods = ops.as_intervals(shop_history(spark, source, min_gap_days))
    interval_counts = ops.stack_intervals(
        periods, [], {"n_open": _has_status(OPEN), "n_closed": _has_status(CLOSED)}
    )
    calendar = read_table(spark, source, "report_dates").dropna()
    counts = ops.status_as_of(
        interval_counts.withColumnsRenamed(
            {"first_day": "valid_from", "last_day": "valid_to"}
        ),
        calendar,
        "report_date",
    )
    return calendar.join(
        counts.select("date_id", "n_open", "n_closed"), "date_id", "left"
    ).fillna(0)


def rolling_active_shops(
    spark: SparkSession, source: str, *, days: DateRange = REPORT_RANGE
) -> DataFrame:
    """Compute exact daily counts of distinct active shops over rolling 7-, 30- and 90-day windows.

    Each activity spell is extended until it leaves the window or the next spell starts. A shop's extended intervals
    never overlap, so counting them gives a distinct count without collecting a set of shops per day.
    """
    spells = ops.activity_spells(
        read_activity(spark, source), min_gap_days=min(ROLLING_SPANS)
    )
    next_start = lead("first_day").over(Window.partitionBy(*SHOP).orderBy("first_day"))
    intervals = (
        spells.withColumn("resumed", next_start)
        .withColumn("span", explode(lit(list(ROLLING_SPANS))))
        .withColumn(
            "last_day", date_sub(least(date_add("last_day", "span"), "resumed"), 1)
        )
    )
    return ops.daily_counts(
        intervals,
        days,
        {f"active_{span}d": col("span") == span for span in ROLLING_SPANS},
    )


def estate_movement_monthly(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Break down the monthly change in open shops into first openings, closings and reopenings."""
    months = days.month_starts()
    period_starts = shop_history(spark, source, min_gap_days).withColumns(
        {
            "month_start": trunc("valid_from", "month"),
            "is_first": row_number().over(
                Window.partitionBy(*SHOP).orderBy("valid_from")
            )
            == 1,
        }
    )
    conditions = {
        "n_new": col("is_first"),
        "n_closings": _has_status(CLOSED),
        "n_reopenings": _has_status(OPEN) & ~col("is_first"),
    }
    # One row per month. Months before the report range are included because they determine its opening balance.
    movements = ops.counts_on(period_starts, "month_start", months, conditions)
    net_change = col("n_new") + col("n_reopenings") - col("n_closings")
    balance = F.sum(net_change).over(Window.orderBy("month_start"))
    return movements.select(
        "month_start",
        (balance - net_change).alias("open_before"),
        *conditions,
        balance.alias("open_after"),
    ).filter(days.contains("month_start"))


def open_shops_area_totals(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Count open and closed shops at each quarter start by district, region and overall. Unknown areas form a group."""
    statuses = ops.periods_on(
        shop_history(spark, source, min_gap_days), days.quarter_starts(), "q_start"
    )
    grouping_sets = [
        ["q_start", "region_name", "district_id"],
        ["q_start", "region_name"],
        ["q_start"],
    ]
    area_level = when(grouping("region_name") == 1, "total").when(
        grouping("district_id") == 1, "region"
    )
    return (
        statuses.join(
            read_shop_districts(spark, source, "region_name"), "shop_id", "left"
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            area_level.otherwise("district").alias("area_level"),
            count_if(_has_status(OPEN)).alias("n_open"),
            count_if(_has_status(CLOSED)).alias("n_closed"),
        )
        .select(
            "q_start", "area_level", "region_name", "district_id", "n_open", "n_closed"
        )
    )


def shop_cohort_retention(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Group shops by first trading quarter, and count those open at the start of and trading in each later quarter."""
    quarters = days.quarter_starts()
    blocks = ops.day_blocks(read_activity(spark, source), min_gap_days=min_gap_days)
    first_day = F.min("valid_from").over(Window.partitionBy(*SHOP))
    history = ops.block_history(blocks, min_gap_days=min_gap_days).withColumn(
        "cohort_start", trunc(first_day, "quarter")
    )
    # After its cohort quarter, a shop has exactly one period at each quarter start.
    members = ops.periods_on(history, quarters, "q_start").filter(
        col("q_start") > col("cohort_start")
    )
    return (
        members.join(
            count_quarterly_trading_days(blocks), ["shop_id", "q_start"], "left"
        )
        .groupBy("cohort_start", "q_start")
        .agg(
            count("*").alias("cohort_size"),
            count_if(_has_status(OPEN)).alias("n_open"),
            count("trading_days").alias("n_trading"),
        )
    )


def like_for_like_growth(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORT_RANGE.last.year,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Compare monthly volume year over year for shops that traded in and were open throughout both months."""
    current_year = DateRange.year(year)
    prior_year = DateRange.year(year - 1)
    monthly_volume = (
        read_uploads(spark, source)
        .filter(DateRange(prior_year.first, current_year.last).contains("trans_date"))
        .groupBy("shop_id", trunc("trans_date", "month").alias("month"))
        .agg(total("n_trans").alias("n_trans"))
    )
    open_periods = shop_history(spark, source, min_gap_days).filter(_has_status(OPEN))
    fully_open_months = monthly_volume.join(open_periods, "shop_id").filter(
        (col("valid_from") <= col("month")) & (last_day("month") <= col("valid_to"))
    )
    comparable = (
        fully_open_months.groupBy(
            "shop_id", make_date(lit(year), month("month"), lit(1)).alias("month_start")
        )
        .agg(
            F.sum(when(current_year.contains("month"), col("n_trans"))).alias("volume"),
            F.sum(when(prior_year.contains("month"), col("n_trans"))).alias(
                "volume_year_before"
            ),
        )
        .dropna()
        .select("month_start", lit(1).alias("n_shops"), "volume", "volume_year_before")
    )
    totals = ops.totals_on(comparable, "month_start", current_year.month_starts())
    return totals.withColumn(
        "growth_ratio", safe_divide(col("volume"), col("volume_year_before"))
    )


def count_quarterly_trading_days(blocks: DataFrame) -> DataFrame:
    """Count ``trading_days`` per shop and quarter (``q_start``), omitting quarters without activity."""
    active_days = ops.active_days_within("q_start", quarter_end("q_start"))
    return (
        ops.by_quarter(blocks)
        .groupBy("shop_id", "q_start")
        .agg(F.sum(active_days).alias("trading_days"))
    )


def _has_status(status: str) -> Column:
    return col("status") == status
