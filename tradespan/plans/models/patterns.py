"""Cluster shops by their distribution of sales across the days of the week."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    lit,
    transform,
)

from tradespan import operators as ops
from tradespan.functions.dates import iso_weekday
from tradespan.functions.values import total
from tradespan.plans.volume import deduplicate_uploads
from tradespan.sources.inputs import read_table
from tradespan.workspace import materialize

# k-means can converge to a poor local optimum, so train with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def trading_pattern_clusters(
    spark: SparkSession, source: str, *, n_clusters: int = 4, min_trading_days: int = 28
) -> DataFrame:
    """Return the peak weekday and weekly sales pattern cluster for each shop with at least ``min_trading_days``."""
    profiles = _build_weekly_profiles(read_table(spark, source, "shop_activity"))
    profiles = materialize(profiles.filter(col("trading_days") >= min_trading_days))
    # Spark's k-means fails unless initialization finds k distinct points; each init step reliably finds one.
    k = len(profiles.select("features").distinct().take(n_clusters))
    if k < 2:
        return profiles.drop("features").withColumn("cluster_no", lit(0))
    models = [KMeans(k=k, initSteps=k, seed=seed).fit(profiles) for seed in _SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    # Number clusters in sorted centroid order so that the same clusters get the same labels across runs.
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_no = get(
        lit([sorted(centroids).index(centroid) for centroid in centroids]), "prediction"
    )
    return (
        best_model.transform(profiles)
        .withColumn("cluster_no", cluster_no)
        .drop("features", "prediction")
    )


def _build_weekly_profiles(activity: DataFrame) -> DataFrame:
    """Compute each shop's ``trading_days``, ``peak_weekday`` and a ``features`` vector of sales shares by weekday."""
    sales = activity.filter(col("n_trans") > 0)
    trading_days = (
        ops.day_blocks(sales)
        .groupBy("shop_id")
        .agg(F.sum("active_days").alias("trading_days"))
    )
    weekday_totals = array(
        *(total("n_trans", col("weekday") == weekday) for weekday in range(1, 8))
    )
    return (
        deduplicate_uploads(sales)
        .withColumn("weekday", iso_weekday("trans_date"))
        .groupBy("shop_id")
        .agg(F.sum("n_trans").alias("n_trans"), weekday_totals.alias("sales"))
        .join(trading_days, "shop_id")
        .select(
            "shop_id",
            "trading_days",
            array_position("sales", array_max("sales"))
            .cast("int")
            .alias("peak_weekday"),
            array_to_vector(
                transform("sales", lambda volume: volume / col("n_trans"))
            ).alias("features"),
        )
    )
