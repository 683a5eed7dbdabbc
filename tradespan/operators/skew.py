"""Joins, windows and row expansions that keep partitions balanced under data skew."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tradespan.functions.values import named, total
from tradespan.workspace import materialize

# Estimated size of a numeric or date value in a broadcast table, including its share of the row overhead.
_BYTES_PER_VALUE = 16

_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key and an upper bound on its size."""

    rows: DataFrame
    max_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and estimate its size."""
        return cls.measured(materialize(df))

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Estimate the size of ``df`` without materializing it. It should be cheap to scan again."""
        string_sizes = (
            total(octet_length(named(name)))
            for name, dtype in df.dtypes
            if dtype == "string"
        )
        return cls(
            df,
            df.agg(sum(string_sizes, count("*") * _fixed_width(df.schema))).first()[0],
        )

    @classmethod
    def at_most(cls, max_rows: int, df: DataFrame) -> "Lookup":
        """Create a lookup from a DataFrame of numeric and date columns known to have at most ``max_rows`` rows."""
        return cls(df, max_rows * _fixed_width(df.schema))

    def is_empty(self) -> bool:
        """Return whether the lookup is known to be empty."""
        return self.max_bytes == 0

    def fits_broadcast(self) -> bool:
        """Whether the rows stay within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.max_bytes <= _get_broadcast_threshold(self.rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they fit. Use for joins whose keys do not need salting."""
        return broadcast(self.rows) if self.fits_broadcast() else self.rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    facts: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join facts to a lookup, using a broadcast join if the lookup is small enough and ``salted_join`` otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``where`` is an additional join condition.
    """
    if lookup.fits_broadcast():
        return _join(facts, broadcast(lookup.rows), on, how, where)
    return salted_join(facts, lookup.rows, on, how, where)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the fact rows of each hot key and replicates its lookup rows for every salt."""
    hot_keys = broadcast(_find_hot_keys(facts, on))

    def add_salt_counts(df: DataFrame) -> DataFrame:
        # Compare structs for null-safe equality, since null can be the most skewed key.
        return df.join(hot_keys, struct(*on) == col("_hot_key"), "left")

    n_salts = coalesce("_salts", lit(1))
    # Hashing the partition ID spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    hashable_cols = (
        named(field.name) for field in facts.schema if _is_hashable(field.dataType)
    )
    row_hash = xxhash64(*hashable_cols, spark_partition_id())
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted = add_salt_counts(facts).select(
        *map(named, facts.columns), pmod(row_hash, n_salts).alias("_salt")
    )
    replicated = add_salt_counts(lookup).select(
        *map(named, lookup.columns), all_salts.alias("_salt")
    )
    # Fix the partition count, because AQE would size partitions by the join's input rather than its output.
    salted, replicated = (
        df.repartition(get_shuffle_partitions(facts.sparkSession), *on, "_salt")
        for df in (salted, replicated)
    )
    return _join(salted, replicated, [*on, "_salt"], how, where).drop("_salt")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values`` with its running maximum over the key's preceding rows by ``order``.

    To avoid one window partition per key, rows are partitioned by the keys and all but the last ordering column. The
    maxima of preceding groups are computed recursively from one summary row per group. The keys and ordering columns
    must not be null.
    """
    *prefix_cols, sort_col = order
    group_keys = [*keys, *prefix_cols]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_running_max = df.withColumns(
        {name: F.max(value).over(preceding_window) for name, value in values.items()}
    )
    if not prefix_cols:
        return with_running_max
    group_maxima = df.groupBy(*group_keys).agg(
        *(F.max(value).alias(name) for name, value in values.items())
    )
    temp_cols = {f"_{name}": col(name) for name in values}
    preceding_maxima = max_before(group_maxima, keys, prefix_cols, temp_cols).select(
        *group_keys, *temp_cols
    )
    return (
        with_running_max.join(preceding_maxima, group_keys)
        .withColumns({name: greatest(name, f"_{name}") for name in values})
        .drop(*temp_cols)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times in ``count_col``. Large counts are split into chunks across partitions."""
    remaining = explode(sequence(col(count_col), lit(1), lit(-_COPIES_PER_CHUNK)))
    chunks = df.filter(col(count_col) > 0).withColumn(count_col, remaining)
    copies = array_repeat(
        lit(True), least(col(count_col), lit(_COPIES_PER_CHUNK)).cast("int")
    )
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn(count_col, explode(copies))
        .drop(count_col)
    )


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Find keys with more than a quarter of an average shuffle partition's rows, and their salt counts.

    The number of such keys is less than four times the number of partitions.
    """
    counts = facts.groupBy(*on).count()
    ratio = (
        col("count")
        / counts.agg(F.sum("count")).scalar()
        * (4 * get_shuffle_partitions(facts.sparkSession))
    )
    return counts.select(
        struct(*on).alias("_hot_key"), ceil(ratio).alias("_salts")
    ).filter(col("_salts") > 1)


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, where: Column | None
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _is_hashable(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_hashable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_hashable(dtype.elementType)
    return not isinstance(dtype, (MapType, VariantType))


def _fixed_width(dtype: DataType) -> int:
    return (
        sum(_fixed_width(field.dataType) for field in dtype)
        if isinstance(dtype, StructType)
        else _BYTES_PER_VALUE
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
