"""Profile the activity log and reconcile it with the other feeds. A missing day can produce a false closure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    pmod,
    sequence,
    trunc,
    unix_date,
    when,
)

from tradespan import operators as ops
from tradespan.functions.dates import DateRange, day_count, overlap_day_count
from tradespan.functions.values import normalize_label, total
from tradespan.plans.dimension.core import shop_history
from tradespan.plans.dimension.steps import collapse_to_scd2
from tradespan.plans.loading.csv_loads import read_feed
from tradespan.plans.maintenance.corrections import UPSERT, get_latest_corrections
from tradespan.rules import MIN_GAP_DAYS, PERIOD_COLUMNS, REPORT_RANGE, SHOP
from tradespan.sources.csv_feed import select_valid_rows
from tradespan.sources.inputs import read_activity, read_table
from tradespan.sources.register import read_utc_offsets, with_local_day
from tradespan.workspace import materialize

_NUM_BUCKETS = 256


def activity_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate, incomplete, non-positive, late-arriving and unregistered-shop rows per load month."""
    activity = read_table(spark, source, "shop_activity")
    load_date = col("loaded_at").cast("date")
    checks = {
        "n_null_shop": col("shop_id").isNull(),
        "n_null_date": col("trans_date").isNull(),
        "n_null_trans": col("n_trans").isNull(),
        "n_not_positive": col("n_trans") <= 0,
        "n_late": datediff(load_date, "trans_date") > 1,
    }
    # Pre-aggregate by shop and month so that high-volume shops do not skew the join with the register.
    monthly_shop_counts = (
        activity.groupBy(*activity.columns)
        .count()
        .groupBy("shop_id", trunc(load_date, "month").alias("load_month"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(col("count") - 1).alias("n_copies"),
            *(
                total("count", condition).alias(name)
                for name, condition in checks.items()
            ),
        )
    )
    registered_shops = read_table(spark, source, "shops", "shop_id").withColumn(
        "is_listed", lit(True)
    )
    is_unregistered = col("shop_id").isNotNull() & col("is_listed").isNull()
    return (
        monthly_shop_counts.join(registered_shops, "shop_id", "left")
        .groupBy("load_month")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_copies", *checks)),
            total("n_rows", is_unregistered).alias("n_unlisted"),
        )
    )


def csv_table_parity(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Return the periods derived from either the CSV feed or the activity table but not both, for shops in the feed."""
    from_csv = select_valid_rows(read_feed(spark, source)).select(
        "shop_id", "trans_date", lit(True).alias("from_csv")
    )
    from_table = read_activity(spark, source).withColumn("from_csv", lit(False))
    keys = ["shop_id", "from_csv"]
    blocks = ops.day_blocks(
        from_csv.unionByName(from_table), keys, min_gap_days=min_gap_days
    )
    feed_shop_blocks = blocks.withColumn(
        "in_feed", bool_or("from_csv").over(Window.partitionBy(*SHOP))
    ).filter("in_feed")
    return (
        ops.block_history(feed_shop_blocks, keys, min_gap_days)
        .groupBy("shop_id", *PERIOD_COLUMNS)
        .agg(
            when(bool_and("from_csv"), "csv")
            .when(~bool_or("from_csv"), "table")
            .alias("found_in")
        )
        .dropna(subset="found_in")
    )


def activity_receipt_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return the days on which the activity log and the receipts disagree, for shops with connected tills.

    The log is shuffled once, by shop and a date-based salt (``lane``) that spreads high-volume shops across tasks.
    The shop filter, deduplication and daily aggregation of both sources all reuse that partitioning.
    """
    receipts = materialize(read_daily_receipts(spark, source))
    connected_shops = ops.Lookup.of(receipts.select(*SHOP).distinct())
    activity = ops.dated_rows(read_table(spark, source, "shop_activity"))
    salt = pmod(unix_date("trans_date"), _NUM_BUCKETS)
    combined = activity.unionByName(receipts, allowMissingColumns=True).withColumn(
        "lane", salt
    )
    if connected_shops.fits_broadcast():
        combined = combined.join(
            connected_shops.hinted(), "shop_id", "left_semi"
        ).repartition("shop_id", "lane")
    else:
        salted_shops = connected_shops.rows.withColumn(
            "lane", explode(sequence(lit(0), lit(_NUM_BUCKETS - 1)))
        )
        combined = combined.join(salted_shops.hint("merge"), ["shop_id", "lane"])
    logged_volume = F.sum(when(col("n_receipts").isNull(), coalesce("n_trans", lit(0))))
    finding = (
        when(col("n_logged").isNull(), "not_logged")
        .when(col("n_receipts").isNull(), "no_receipts")
        .when(col("n_logged") != col("n_receipts"), "differs")
    )
    return (
        combined.distinct()
        .groupBy("shop_id", "lane", "trans_date")
        .agg(logged_volume.alias("n_logged"), F.max("n_receipts").alias("n_receipts"))
        .select(
            "shop_id", "trans_date", "n_logged", "n_receipts", finding.alias("finding")
        )
        .dropna(subset="finding")
    )


def doubtful_closures(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Return closures that contain till receipts or back-office upserts and may be caused by missing uploads.

    ``is_disproved`` is true if no gap reaches ``min_gap_days`` once those days count as trading days.
    """
    corrections = get_latest_corrections(
        read_table(spark, source, "activity_corrections")
    )
    upserts = corrections.filter(col("change_type") == UPSERT).select(
        "shop_id", "trans_date"
    )
    confirmed_days = (
        read_daily_receipts(spark, source)
        .select(upserts.columns)
        .union(upserts)
        .distinct()
    )
    closures = ops.closed_periods(
        read_activity(spark, source), min_gap_days=min_gap_days
    )
    previous_date = lag("trans_date").over(
        Window.partitionBy("shop_id", "closed_from").orderBy("trans_date")
    )
    gap_to_reopening = day_count(F.max("trans_date"), "closed_to")
    return (
        closures.join(confirmed_days, "shop_id")
        .filter(col("trans_date").between(col("closed_from"), col("closed_to")))
        .withColumn(
            "gap_days",
            datediff("trans_date", coalesce(previous_date, date_sub("closed_from", 1))),
        )
        .groupBy("shop_id", "closed_from", "closed_to")
        .agg(
            count("*").alias("witnessed_days"),
            greatest(F.max("gap_days"), gap_to_reopening).alias("longest_gap_days"),
        )
        .withColumn("is_disproved", col("longest_gap_days") < min_gap_days)
    )


def reported_status_agreement(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Count days and shops for each combination of manager-reported status and status observed in the log."""
    reported = ops.clip(ops.as_intervals(collapse_to_scd2(spark, source)), days)
    reported = reported.withColumn("reported_status", normalize_label("status")).drop(
        "status"
    )
    # A shop's periods are disjoint on each side, so the number of calendar days bounds the join fan-out.
    return (
        reported.join(shop_history(spark, source, min_gap_days), "shop_id")
        .withColumn(
            "n_days",
            overlap_day_count(("first_day", "last_day"), ("valid_from", "valid_to")),
        )
        .filter(col("n_days") > 0)
        .groupBy("reported_status", col("status").alias("observed_status"))
        .agg(
            F.sum("n_days").alias("n_days"), count_distinct("shop_id").alias("n_shops")
        )
    )


def read_daily_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct receipts (``n_receipts``) per shop and local trading day, omitting days without receipts."""
    receipts = (
        read_table(spark, source, "till_receipts", "receipt_id", "shop_id", "sold_at")
        .dropna()
        .distinct()
    )
    return (
        with_local_day(receipts, read_utc_offsets(spark, source))
        .groupBy("shop_id", col("local_day").alias("trans_date"))
        .agg(count("*").alias("n_receipts"))
    )
