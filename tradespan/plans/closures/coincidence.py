"""Analysis of overlapping closures across shops."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    exists,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from tradespan import operators as ops
from tradespan.functions.dates import day_bin, day_count
from tradespan.plans.dimension.steps import closed_periods
from tradespan.rules import MIN_GAP_DAYS, SHOP
from tradespan.sources.inputs import read_table
from tradespan.workspace import materialize

# Adjacency is symmetric, so checking four of a grid cell's eight neighbours covers every pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def district_peak_closures(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Return each district's peak number of concurrent closures, the first peak date and the total days at the peak."""
    closures = _closures_by(spark, source, "district_id", min_gap_days)
    counts = (
        ops.stack_intervals(closures, ["district_id"], {"peak_closed": lit(True)})
        .groupBy("district_id", "peak_closed")
        .agg(
            F.min("first_day").alias("first_peak_day"),
            F.sum(day_count("first_day", "last_day")).alias("peak_days"),
        )
    )
    return ops.latest_rows(
        counts,
        ["district_id"],
        ["peak_closed"],
        ["peak_closed", "first_peak_day", "peak_days"],
    )


def overlapping_closure_pairs(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Find pairs of a franchisee's shops with overlapping closures, and the Jaccard index of their closed days."""
    closures = _closures_by(spark, source, "franchisee_id", min_gap_days)
    closures = closures.withColumn(
        "closed_days", F.sum("idle_days").over(Window.partitionBy(*SHOP))
    ).drop("idle_days")
    shop_columns = ("earlier.shop_id", "later.shop_id")
    shared_days = F.sum("shared_days")
    union_days = (
        F.max(col("earlier.closed_days") + col("later.closed_days")) - shared_days
    )
    return (
        ops.overlaps(
            materialize(closures), ["franchisee_id"], bin_days=min_gap_days - 1
        )
        .groupBy(
            "franchisee_id",
            least(*shop_columns).alias("shop_a"),
            greatest(*shop_columns).alias("shop_b"),
        )
        .agg(
            shared_days.alias("shared_days"),
            (shared_days / union_days).alias("overlap_share"),
        )
    )


def closure_waves(
    spark: SparkSession,
    source: str,
    *,
    tolerance_days: int = 7,
    min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Cluster each district's closures by start and end date to detect events such as area-wide shutdowns.

    Two closures are linked if both their start and end dates are within ``tolerance_days``; a wave is a connected
    component of at least two closures. Closures are binned on a grid of start and end dates, so that all closures in a
    cell are linked. Only adjacent cells are compared, which bounds the graph by the date range, not the shop count.
    """
    width = tolerance_days + 1
    cell = struct(
        "district_id",
        day_bin("first_day", width).alias("column"),
        day_bin("last_day", width).alias("row"),
    )
    closures = materialize(
        _closures_by(spark, source, "district_id", min_gap_days).withColumn(
            "cell", cell
        )
    )
    components = ops.connected_components(_linked_cells(closures, tolerance_days)).toDF(
        "cell", "wave"
    )
    return (
        ops.lookup_join(closures, ops.Lookup.of(components), ["cell"], "left")
        .groupBy("district_id", coalesce("wave", "cell"))
        .agg(
            F.min(struct("first_day", col("shop_id").alias("first_shop_id"))).alias(
                "start"
            ),
            F.max("last_day").alias("last_day"),
            count("*").alias("n_closures"),
            count_distinct("shop_id").alias("n_shops"),
        )
        .filter(col("n_closures") > 1)
        .select("district_id", "start.*", "last_day", "n_closures", "n_shops")
    )


def _closures_by(
    spark: SparkSession, source: str, group_column: str, min_gap_days: int
) -> DataFrame:
    """Return closure intervals with ``group_column`` from the shops table, excluding shops without a group."""
    shop_groups = read_table(spark, source, "shops", "shop_id", group_column).dropna()
    closures = closed_periods(spark, source, min_gap_days=min_gap_days)
    return ops.as_intervals(closures, "closed_from", "closed_to").join(
        shop_groups, "shop_id"
    )


def _linked_cells(closures: DataFrame, tolerance_days: int) -> DataFrame:
    """Return adjacent cell pairs with linked closures. A cell has at most ``(tolerance_days + 1) ** 2`` points."""

    def is_within_tolerance(a: Column, b: Column) -> Column:
        distances = (
            F.abs(datediff(a[field], b[field])) for field in ("first_day", "last_day")
        )
        return greatest(*distances) <= tolerance_days

    def shift_cell(dx: int, dy: int) -> Column:
        return (
            col("cell")
            .withField("column", col("cell.column") + dx)
            .withField("row", col("cell.row") + dy)
        )

    cells = closures.groupBy("cell").agg(
        collect_set(struct("first_day", "last_day")).alias("points")
    )
    return (
        cells.withColumn(
            "other_cell",
            explode(array(*(shift_cell(*offset) for offset in _NEIGHBOUR_OFFSETS))),
        )
        .join(cells.toDF("other_cell", "other_points"), "other_cell")
        .filter(
            exists(
                "points",
                lambda a: exists("other_points", lambda b: is_within_tolerance(a, b)),
            )
        )
        .select("cell", "other_cell")
    )
