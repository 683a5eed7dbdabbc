"""Entity-level sampling that keeps all rows of each sampled entity."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

from tradespan.operators.quantiles import ranked_histogram
from tradespan.workspace import cached

_SLOT_BITS = 16


class Sample(NamedTuple):
    """All ``rows`` of the ``n_drawn`` entities sampled from a population of ``n_entities``."""

    rows: DataFrame
    n_entities: int
    n_drawn: int


def sample_entities(df: DataFrame, key: str, one_in: int, seed: int = 0) -> Sample:
    """Sample one in ``one_in`` distinct values of the integer column ``key``, rounded up, keeping all their rows.

    Keys with the lowest hashes are selected, so the sample is deterministic and independent of partitioning. To avoid
    a global sort, a histogram of the leading hash bits locates the bucket containing the cutoff, and only that bucket
    (1/65,536 of the entities) is ranked. Distinct integers have distinct hashes, so the sample size is exact.
    """
    key_hash = xxhash64(lit(seed), key)
    rows = df.filter(col(key).isNotNull())
    bucket = shiftright(key_hash, 64 - _SLOT_BITS)
    hashes = (
        rows.select(key)
        .distinct()
        .select(key_hash.alias("ticket"), bucket.alias("slot"))
    )
    with cached(hashes):
        histogram = ranked_histogram(hashes, [], "slot")
        cutoff = (
            histogram.filter(col("up_to") * one_in >= col("n_values"))
            .orderBy("slot")
            .first()
        )
        if cutoff is None:
            return Sample(rows, 0, 0)
        sample_size = -(-cutoff.n_values // one_in)
        rank = (
            row_number().over(Window.partitionBy("slot").orderBy("ticket")).cast("long")
        )
        ranked = hashes.filter(col("slot") == cutoff.slot).withColumn(
            "place", rank + (cutoff.up_to - cutoff.frequency)
        )
        max_hash = ranked.filter(col("place") == sample_size).first().ticket
    return Sample(rows.filter(key_hash <= max_hash), cutoff.n_values, sample_size)
