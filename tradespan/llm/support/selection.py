"""Filter, deduplicate and sample wide tables while avoiding full shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tradespan.workspace import materialize

# About 50 MB as a broadcast table, which is far cheaper than shuffling the texts being filtered.
MAX_BROADCAST_IDS = 2_000_000


def filter_by_ids(
    df: DataFrame, key: str, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows whose ``key`` is in the single-column DataFrame ``ids``, or the unmatched rows with ``left_anti``.

    This triggers a count of ``ids``, so it should be materialized. It is broadcast if small enough, otherwise shuffled.
    """
    lookup_df = ids.toDF("wanted")
    right_df = broadcast(lookup_df) if ids.count() <= MAX_BROADCAST_IDS else lookup_df
    return df.join(right_df, df[key] == lookup_df["wanted"], how)


def deduplicate_by_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """Keep the first row per ``key`` by ``order``, and all null-key rows. Only duplicate-key rows are shuffled."""
    duplicate_keys = materialize(
        df.select(key).dropna().groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    first_rows = (
        filter_by_ids(df, key, duplicate_keys)
        .groupBy(key)
        .agg(min_by(struct("*"), order).alias("first"))
    )
    return filter_by_ids(df, key, duplicate_keys, "left_anti").union(
        first_rows.select("first.*")
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def sample_approx(df: DataFrame, n_rows: int, hash_col: Column | str) -> DataFrame:
    """Sample about ``n_rows`` rows by hashing ``hash_col``, or return all rows if there are at most ``n_rows``."""
    return df.filter(uniform_draw(0, hash_col) * df.count() < n_rows)
