"""Find root nodes and connected components at any depth in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, replacing the previous one. Joins use ``lookup_join`` so that the
edges of a high-degree node do not all end up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tradespan.operators.skew import Lookup, lookup_join
from tradespan.workspace import Scratch, materialize


def follow_links(links: DataFrame) -> DataFrame:
    """Follow the single ``parent`` link of each ``node`` to find its ``root`` and its ``depth`` below that root.

    Root and depth are null if the path enters a cycle. Each iteration doubles the distance covered (pointer jumping).
    """
    first_hop = (
        col("parent").alias("at"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("arrived"),
    )
    with Scratch(links.sparkSession) as scratch:
        paths = materialize(links.select("node", *first_hop))
        n_paths = paths.count()
        explored_depth = max_resolved_depth = 0
        # Depths are contiguous, so once no path ends at the maximum explored depth, all unresolved paths are in cycles.
        while max_resolved_depth == explored_depth:
            paths = scratch.replace_all(_jump_pointers(paths, n_paths))
            explored_depth = 2 * explored_depth + 1
            max_resolved_depth = paths.filter("arrived").agg(F.max("depth")).first()[0]
        root, depth = (when(col("arrived"), col(name)) for name in ("at", "depth"))
        return scratch.keep(
            paths.select("node", root.alias("root"), depth.alias("depth"))
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every ``node`` linked to another node with its ``component``, identified by the component's minimum node.

    ``links`` has two columns of the same orderable type. This is the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which rewires edges towards smaller nodes
    until each component is a star.
    """
    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    ).filter("high != low")
    with Scratch(links.sparkSession) as scratch:
        while True:
            edges = scratch.replace_all(edges.distinct())
            nodes = materialize(_neighbourhoods(edges))
            # In a star, any node with a smaller neighbour has degree 1.
            is_unconverged = (col("lowest") < col("node")) & (col("degree") > 1)
            n_nodes, n_unconverged = nodes.agg(
                count("*"), count_if(is_unconverged)
            ).first()
            if not n_unconverged:
                return scratch.keep(
                    nodes.select("node", col("lowest").alias("component"))
                )
            edges = _small_star(_large_star(edges, nodes, n_nodes), n_nodes)


def _jump_pointers(paths: DataFrame, n_paths: int) -> DataFrame:
    """Extend each path with the path that starts at its current endpoint."""
    next_paths = paths.select(
        col("node").alias("at"), struct("at", "depth", "arrived").alias("onward")
    )
    return lookup_join(
        paths, Lookup.at_most(n_paths, next_paths), ["at"], "left"
    ).select(
        "node",
        coalesce("onward.at", "at").alias("at"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.arrived", lit(True)).alias("arrived"),
    )


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and the minimum of the node and its neighbours (``lowest``)."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = Lookup.at_most(
        n_nodes, nodes.select(col("node").alias("low"), "lowest")
    )
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", col("lowest").alias("low")
    )


def _small_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = Lookup.at_most(
        n_nodes, edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return lookup_join(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), col("lowest").alias("low")
    )
