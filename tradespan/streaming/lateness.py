"""Monitor the activity stream for out-of-order rows that can change published history.

A row is *out of order* if a row for the same shop with a later trading day was loaded strictly before it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tradespan import operators as ops
from tradespan.functions.values import total
from tradespan.rules import SHOP
from tradespan.sources.stored import StoredTable, partition_by_hash, read_stored
from tradespan.streaming.batches import is_new_batch, start, with_batch_id
from tradespan.streaming.replay import Feed, replay_table
from tradespan.workspace import materialize

_FEED = Feed(
    "shop_activity", ("shop_id", "trans_date", "loaded_at"), arrival="loaded_at"
)

_SUM_COLUMNS = ("n_rows", "n_behind")
_MAX_COLUMNS = ("max_days_behind", "newest_day", "last_loaded_at")

_ROWS_PER_LANE = 250_000


def watch_lateness(
    activity: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each shop's total and out-of-order row counts in the ``lateness`` table, overall and by load month.

    For rows loaded after all of a shop's previous rows, its latest trading day is the only state needed. If a batch
    contains earlier load times, the shop's months from that time onward are recomputed from the ``arrivals`` table,
    reading only those months' partitions.
    """
    spark = activity.sparkSession
    arrivals = StoredTable(spark, f"{output}/arrivals", "unix_date(load_month)")
    lateness = StoredTable(
        spark, f"{output}/lateness", partition_by_hash(spark, "shop_id")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("n_rows", lit(1))
        if is_new_batch(arrivals, batch_id):
            with_month = new.withColumn("load_month", _truncate_to_month("loaded_at"))
            arrivals.append(with_batch_id(with_month, batch_id), batch_id=batch_id)
        if is_new_batch(lateness, batch_id):
            shops = new.groupBy(*SHOP).agg(F.min("loaded_at").alias("batch_start"))
            lateness.merge(
                shops,
                SHOP,
                partial(_update_shop_state, new=new, arrivals=arrivals),
                batch_id=batch_id,
            )

    return start(
        ops.dated_rows(activity).select(*_FEED.columns), output, process_batch, every
    )


def stream_out_of_order_rows(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replay the activity log and return each shop's total and out-of-order row counts and maximum lateness in days."""
    output = replay_table(spark, source, _FEED, watch_lateness, output)
    lateness = read_stored(spark, f"{output}/lateness")
    return lateness.select("shop_id", "n_rows", "n_behind", "max_days_behind")


def _update_shop_state(
    stored: DataFrame | None, shops: DataFrame, new: DataFrame, arrivals: StoredTable
) -> DataFrame:
    """Return the state of the batch's shops after applying ``new``, which must be the latest batch in ``arrivals``."""
    if stored is None:
        return _aggregate_shop_state(_compute_lateness_metrics(new))
    monthly_state = materialize(
        stored.join(shops, "shop_id").select("shop_id", "batch_start", inline("months"))
    )
    is_unaffected = col("last_loaded_at") < col("batch_start")
    retained_state = monthly_state.filter(is_unaffected).select(
        *SHOP, *_SUM_COLUMNS, *_MAX_COLUMNS
    )
    # One zero-weight seed row per shop summarizes its unaffected months without changing the counts.
    rows = new.union(
        retained_state.groupBy(*SHOP).agg(
            F.max("newest_day"), F.max("last_loaded_at"), lit(0)
        )
    )
    stale_months = monthly_state.filter(~is_unaffected).select("shop_id", "load_month")
    if n_stale := stale_months.count():
        history = arrivals.read_near(stale_months).filter(
            col("batch_id") < arrivals.progress["batch_id"]
        )
        history = ops.lookup_join(
            history,
            ops.Lookup.at_most(n_stale, stale_months),
            stale_months.columns,
            "left_semi",
        )
        rows = rows.union(history.select(rows.columns))
    return _aggregate_shop_state(
        _compute_lateness_metrics(rows).unionByName(retained_state)
    )


def _compute_lateness_metrics(arrivals: DataFrame) -> DataFrame:
    """Compute each row's contribution to its shop's state. Rows are shuffled once, however many are out of order."""
    # Break load time ties by ascending trading day so rows loaded together never make each other out of order.
    window = Window.partitionBy(*SHOP, "lane").orderBy(
        asc_nulls_last("loaded_at"), "trans_date"
    )
    running_max_date = F.max("trans_date").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    days_late = when(col("loaded_at").isNull(), 0).otherwise(
        datediff(running_max_date, "trans_date")
    )
    with_lateness = _salt_arrivals(arrivals).withColumn("max_days_behind", days_late)
    return with_lateness.select(
        "shop_id",
        "n_rows",
        when(col("max_days_behind") > 0, col("n_rows")).alias("n_behind"),
        "max_days_behind",
        col("trans_date").alias("newest_day"),
        col("loaded_at").alias("last_loaded_at"),
    )


def _salt_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add a ``lane`` salt that splits each skewed shop into independent buckets, so no task sorts all of its rows.

    Only the first arrival of a trading day can advance a shop's latest day. For shops with multiple buckets, those
    arrivals are replicated to every bucket as zero-weight rows, at most one per calendar day.
    """
    bucket_counts = arrivals.groupBy(*SHOP).agg(
        ceil(count("*") / _ROWS_PER_LANE).alias("lanes")
    )
    skewed_shops = ops.Lookup.of(bucket_counts.filter("lanes > 1"))
    if skewed_shops.is_empty():
        return arrivals.withColumn("lane", lit(0))
    # The partition ID spreads even identical rows across buckets and is stable across task retries.
    salt = pmod(
        xxhash64("trans_date", "loaded_at", spark_partition_id()),
        coalesce("lanes", lit(1)),
    )
    salted = ops.lookup_join(arrivals, skewed_shops, SHOP, "left").withColumn(
        "lane", salt
    )
    first_arrivals = (
        ops.lookup_join(arrivals, skewed_shops, SHOP)
        .groupBy(*SHOP, "trans_date", "lanes")
        .agg(F.min("loaded_at").alias("loaded_at"), lit(0).alias("n_rows"))
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    )
    return salted.unionByName(first_arrivals).drop("lanes")


def _aggregate_shop_state(metrics: DataFrame) -> DataFrame:
    aggs = [
        *(total(name).alias(name) for name in _SUM_COLUMNS),
        *(F.max(name).alias(name) for name in _MAX_COLUMNS),
    ]
    monthly_state = metrics.groupBy(
        *SHOP, _truncate_to_month("last_loaded_at").alias("load_month")
    ).agg(*aggs)
    months = collect_list(struct("load_month", *_SUM_COLUMNS, *_MAX_COLUMNS))
    return monthly_state.groupBy(*SHOP).agg(*aggs, months.alias("months"))


def _truncate_to_month(timestamp_column: str) -> Column:
    return trunc(col(timestamp_column).cast("date"), "month")
