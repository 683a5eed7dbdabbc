"""Back-office corrections that upsert or delete entire trading days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tradespan import operators as ops
from tradespan.plans.maintenance.stored_dimension import StoredDimension
from tradespan.plans.volume import read_daily_volume
from tradespan.rules import MIN_GAP_DAYS, SHOP
from tradespan.sources.inputs import read_activity, read_table
from tradespan.sources.stored import StoredTable, partition_by_days, store
from tradespan.workspace import cached, new_folder

UPSERT = "upsert"
DELETE = "delete"

_SHOP_DAY_KEY = ("shop_id", "trans_date")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued valid correction for each shop and day."""
    valid = corrections.filter(_invalid_column_name().isNull())
    return ops.latest_rows(
        valid, _SHOP_DAY_KEY, ["issued_at", "correction_id"], ["change_type", "n_trans"]
    )


def apply_corrections(daily_table: StoredTable, corrections: DataFrame) -> None:
    """Merge corrections into a daily table. This is idempotent because values are overwritten, not incremented."""

    def build_upsert_rows(_stored: DataFrame | None, changes: DataFrame) -> DataFrame:
        upserts = changes.filter(col("change_type") == UPSERT)
        return upserts.select(
            *_SHOP_DAY_KEY, col("n_trans").cast("long"), lit(True).alias("corrected")
        )

    daily_table.merge(
        get_latest_corrections(corrections), _SHOP_DAY_KEY, build_upsert_rows
    )


def restate_corrected_shops(
    dimension: StoredDimension, activity: DataFrame, corrections: DataFrame
) -> None:
    """Rebuild the periods of the shops affected by ``corrections``, leaving other shops unchanged.

    Deleting a day can split any period, so unlike a refresh this needs those shops' full ``activity`` history.
    """

    def build_blocks(df: DataFrame) -> DataFrame:
        return ops.day_blocks(df, min_gap_days=dimension.min_gap_days)

    with cached(get_latest_corrections(corrections)) as changes:
        affected_shops = ops.Lookup.of(changes.select(*SHOP).distinct())
        original_blocks = ops.lookup_join(
            build_blocks(activity), affected_shops, SHOP, "left_semi"
        )
        added, removed = (
            build_blocks(changes.filter(col("change_type") == kind))
            for kind in (UPSERT, DELETE)
        )
        dimension.restate(
            affected_shops.rows, ops.amend_blocks(original_blocks, added, removed)
        )


def activity_apply_corrections(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Store each shop's daily volumes and merge the back office's upserts and deletes into them.

    The result is written to the ``daily`` table. Invalid corrections are written to ``rejected_corrections``.
    """
    output = output or new_folder(spark, "corrections")
    corrections = read_table(spark, source, "activity_corrections")
    store(
        corrections.withColumn("reason", _invalid_column_name()).dropna(
            subset="reason"
        ),
        f"{output}/rejected_corrections",
    )
    daily_table = StoredTable(
        spark, f"{output}/daily", partition_by_days(spark, "trans_date")
    )
    daily_table.replace(
        read_daily_volume(spark, source).withColumn("corrected", lit(False))
    )
    apply_corrections(daily_table, corrections)
    return daily_table.read()


def dimension_after_corrections(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Restate the stored dimension after corrections have added or deleted trading days.

    If the dimension does not exist yet, it is first built from the uncorrected log.
    """
    activity = read_activity(spark, source)
    dimension = StoredDimension(
        spark, output or new_folder(spark, "dimension"), min_gap_days
    )
    if not dimension.table.exists:
        dimension.rebuild(activity)
    restate_corrected_shops(
        dimension, activity, read_table(spark, source, "activity_corrections")
    )
    return dimension.periods()


def _invalid_column_name() -> Column:
    """Return the name of the first column that fails validation, or null if the correction is valid."""
    return (
        when(col("shop_id").isNull(), "shop_id")
        .when(col("trans_date").isNull(), "trans_date")
        .when(
            col("change_type").isNull() | ~col("change_type").isin(UPSERT, DELETE),
            "change_type",
        )
    )
