"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from tests.support import to_multiset, create_df, rows
from tradespan import operators as ops


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows are identical and another third have a null key."""
    return spark.range(6000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "if(id % 3 = 0, 0, id) AS amount",
    )


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        [(key, max_amount) for key in (None, *range(300)) for max_amount in (10, 3000)],
        "key bigint, top int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, lookup, either_join, how):
    condition = col("amount") <= col("top")
    expected_df = facts.join(
        lookup, (facts["key"] == lookup["key"]) & condition, how
    ).drop(lookup["key"])
    assert rows(
        ops.lookup_join(facts, ops.Lookup.of(lookup), ["key"], how, condition)
    ) == rows(expected_df)


def test_salted_join_distributes_duplicates_and_null_keys(facts, lookup, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "32")
    assert (
        largest_partition_share(ops.salted_join(facts, lookup, ["key"], "left")) < 0.15
    )


def test_overlaps_distributes_high_fanout_join_across_partitions(spark):
    intervals_df = spark.range(600).selectExpr(
        "1 AS key", "id", "DATE'2021-01-01' first_day", "DATE'2022-01-01' last_day"
    )
    assert (
        largest_partition_share(ops.overlaps(intervals_df, ["key"], bin_days=29)) < 0.3
    )


@pytest.mark.parametrize(
    ("limit", "n_rows", "fits"),
    [
        ("10MB", 1000, True),
        ("10485760b", 10**7, False),
        ("1g", 10**7, True),
        ("100", 1000, False),
        ("-1", 0, False),
    ],
)
def test_fits_broadcast_respects_session_threshold(
    lookup, setting, limit, n_rows, fits
):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    assert ops.Lookup.at_most(n_rows, lookup).fits_broadcast() == fits


def test_lookup_size_estimate_accounts_for_string_length(spark):
    short_df, long_df = (
        spark.range(200).select(repeat(lit("x"), length).alias("name"))
        for length in (10, 100_000)
    )
    assert (
        ops.Lookup.of(short_df).fits_broadcast(),
        ops.Lookup.of(long_df).fits_broadcast(),
    ) == (True, False)


def test_max_before_matches_single_window_running_max(spark):
    df = spark.range(500).selectExpr(
        "id",
        "id % 2 AS key",
        "id % 7 AS coarse",
        "id div 50 AS fine",
        "if(id % 5 = 0, null, hash(id) % 40 + id) AS value",
    )
    order_cols = ["coarse", "fine", "id"]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = ops.max_before(df, ["key"], order_cols, {"best": col("value")})
    assert rows(result_df.select("id", "best")) == rows(
        df.select("id", F.max("value").over(preceding_window))
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = [
        ("one", 1),
        ("chunk", 10_000),
        ("chunk and one", 10_001),
        ("hot", 400_000),
    ]
    repeated_df = ops.repeat_rows(
        create_df(spark, [("none", 0), *counts], "name string, n bigint"), "n"
    )
    assert rows(repeated_df.groupBy("name").count()) == to_multiset(counts)
    assert largest_partition_share(repeated_df) < 0.3
