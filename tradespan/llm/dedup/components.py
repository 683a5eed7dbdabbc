"""Local and distributed connected components for similarity graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradespan.operators.graph import connected_components

_LINKS_PER_TASK = 500_000


def min_reachable_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest id reachable from each of ``ids``. Edges are (``left``, ``right``) indices into ``ids``."""
    order = np.argsort(ids)
    ranks = np.argsort(order)
    roots = np.arange(len(ids))
    left = ranks[left]
    right = ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return ids[order[roots[ranks]]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``id`` with the lowest id in its ``component``, given materialized (id, root) ``edges``.

    Edges are first range-partitioned and contracted into star graphs within each task, like a map-side combine, which
    avoids most of the distributed iterations.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["id"].to_numpy(), batch["root"].to_numpy()])
            for batch in batches
        ]
        if endpoints:
            ids, indices = np.unique(
                np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
            )
            yield pa.record_batch(
                {"id": ids, "root": min_reachable_ids(ids, *indices.reshape(2, -1))}
            )

    edges = edges.select("id", "root").filter("id != root")
    partitioned = edges.repartitionByRange(
        edges.count() // _LINKS_PER_TASK + 1, "root", "id"
    )
    return connected_components(
        partitioned.mapInArrow(contract_edges, "id bigint, root bigint")
    ).toDF("id", "component")
