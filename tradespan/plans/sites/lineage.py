"""Trace shop lineage across id changes, using ``predecessor_id`` in the shop register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tradespan import operators as ops
from tradespan.rules import MIN_GAP_DAYS
from tradespan.sources.inputs import read_activity, read_table


def shop_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Return each registered shop with its site's original shop id and the number of id changes since.

    ``outcome`` is ``unlisted`` if the root shop references a predecessor missing from the register, ``loop`` if the
    predecessor chain contains a cycle, and ``complete`` otherwise.
    """
    shops = _read_register(spark, source)
    edges = _get_predecessor_edges(shops)
    lineage = ops.follow_links(edges).toDF("shop_id", "root_id", "depth")
    roots = shops.join(edges, shops["shop_id"] == edges["node"], "left_anti").select(
        col("shop_id").alias("root_id"),
        when(col("predecessor_id").isNull(), "complete")
        .otherwise("unlisted")
        .alias("outcome"),
    )
    roots = ops.Lookup.of(roots)
    renumbered_shops = ops.lookup_join(lineage, roots, ["root_id"], "left").fillna(
        {"outcome": "loop"}
    )
    root_shops = roots.rows.withColumns({"shop_id": col("root_id"), "depth": lit(0)})
    return renumbered_shops.unionByName(root_shops).withColumn(
        "depth", col("depth").cast("int")
    )


def site_status_history(
    spark: SparkSession, source: str, *, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Build open and closed periods per site, so that a gap between an old and a new shop id appears as a closure.

    A site is a connected component of the predecessor graph, identified by its lowest shop id.
    """
    sites = ops.connected_components(
        _get_predecessor_edges(_read_register(spark, source))
    ).toDF("shop_id", "site_id")
    blocks = ops.day_blocks(read_activity(spark, source), min_gap_days=min_gap_days)
    site_blocks = blocks.join(sites, "shop_id", "left").withColumn(
        "site_id", coalesce("site_id", "shop_id")
    )
    return ops.block_history(
        ops.unite_blocks(site_blocks, ["site_id"]), ["site_id"], min_gap_days
    )


def _read_register(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "shops", "shop_id", "predecessor_id")


def _get_predecessor_edges(shops: DataFrame) -> DataFrame:
    """Return an edge from each shop (``node``) to its predecessor (``parent``), if the predecessor is registered."""
    registered_ids = ops.Lookup.at_most(
        shops.count(), shops.select(col("shop_id").alias("parent"))
    )
    return ops.lookup_join(
        shops.dropna().toDF("node", "parent"), registered_ids, ["parent"], "left_semi"
    )
