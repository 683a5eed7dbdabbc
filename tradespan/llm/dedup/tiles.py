"""Partition all-pairs comparisons within a group into tiles of bounded size, without materialising the pairs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tradespan.operators.skew import Lookup, lookup_join

TILE_KEYS = ("tile_row", "tile_column")


def replicate_to_tiles(
    members: DataFrame, keys: Sequence[str], capacity: int, weight: Column, kind: Column
) -> DataFrame:
    """Assign each member ``id`` to a ``chunk`` and replicate its row to every tile that includes that chunk.

    Groups whose total weight exceeds ``capacity`` are split into chunks of roughly that weight. A tile pairs a chunk
    with another chunk or with itself. Members of the same ``kind`` need no comparison, so tiles between chunks of a
    group's dominant kind (by weight) are skipped, and an oversized group of a single kind produces no tiles. Members
    with a null kind are compared with all others.
    """
    kind_weights = members.groupBy(*keys, kind.alias("kind")).agg(
        F.sum(weight).alias("weight")
    )
    main_kind = F.max(
        struct(
            when(isnotnull("kind"), col("weight")).otherwise(0).alias("weight"), "kind"
        )
    )
    groups = kind_weights.groupBy(*keys).agg(
        F.sum("weight").alias("total"), main_kind.alias("main")
    )
    oversized_groups = groups.filter(col("total") > capacity).select(
        *keys,
        col("main.kind").alias("main_kind"),
        ceil((col("total") - col("main.weight")) / capacity).alias("n_mixed"),
        ceil(col("main.weight") / capacity).alias("n_main"),
    )
    n_mixed = coalesce("n_mixed", lit(1))
    n_main = coalesce("n_main", lit(0))
    is_main = kind == col("main_kind")
    member_hash = xxhash64(*keys, "id")
    chunk = when(is_main, n_mixed + pmod(member_hash, n_main)).otherwise(
        pmod(member_hash, n_mixed)
    )
    n_replicas = when(is_main, n_mixed).otherwise(n_mixed + n_main)
    return (
        lookup_join(members, Lookup.of(oversized_groups), keys, "left")
        .filter(n_mixed > 0)
        .select(
            *members.columns,
            chunk.alias("chunk"),
            explode(sequence(lit(0), n_replicas - 1)).alias("other"),
        )
        .withColumns(
            dict(zip(TILE_KEYS, (least("chunk", "other"), greatest("chunk", "other"))))
        )
        .drop("other")
    )


def split_tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's left and right chunks, and whether both are the same chunk."""
    chunks = tile["chunk"].to_numpy()
    row, column = (tile[name][0].as_py() for name in TILE_KEYS)
    return (
        np.flatnonzero(chunks == row),
        np.flatnonzero(chunks == column),
        row == column,
    )
