"""Test the interval operators against brute-force daily and pairwise reference implementations."""

from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from tests.support import (
    OPEN_END_DATE,
    to_multiset,
    day,
    days_between,
    create_df,
    rows,
    collapse_runs,
)
from tradespan import operators as ops
from tradespan.plans.quality.declared import audit_periods, repair_periods
from tradespan.sources.inputs import read_table

SCHEMA = "key int, id int, first_day date, last_day date"
ALL_DAYS = days_between(day(0), day(200))

intervals_strategy = st.lists(
    st.tuples(
        st.integers(0, 7), st.integers(0, 130), st.integers(0, 3) | st.integers(0, 70)
    ),
    min_size=60,
    max_size=60,
).map(
    lambda specs: [
        (key, n, day(start), day(start + length))
        for n, (key, start, length) in enumerate(specs)
    ]
)


def get_covering_ids(records):
    """Map each (key, date) pair to the IDs of the intervals that cover it."""
    ids = {}
    for key, interval_id, start, end in records:
        for date in days_between(start, end):
            ids.setdefault((key, date), []).append(interval_id)
    return ids


def expand_to_days(segments_df):
    segments = segments_df.collect()
    return to_multiset(
        (key, date, value)
        for key, start, end, value in segments
        for date in days_between(start, end)
    )


@given(records=intervals_strategy)
def test_resolve_overlaps_keeps_highest_rank_per_day(spark, records):
    segments_df = ops.resolve_overlaps(
        create_df(spark, records, SCHEMA), ["key"], col("id")
    )
    assert expand_to_days(segments_df) == to_multiset(
        (*key_date, max(ids)) for key_date, ids in get_covering_ids(records).items()
    )


@given(records=intervals_strategy)
def test_stack_intervals_counts_intervals_per_day(spark, records):
    segments_df = ops.stack_intervals(
        create_df(spark, records, SCHEMA), ["key"], {"n": lit(True)}
    )
    assert expand_to_days(segments_df.filter("n > 0")) == to_multiset(
        (*key_date, len(ids)) for key_date, ids in get_covering_ids(records).items()
    )


@given(records=intervals_strategy)
def test_merges_adjacent_and_nested_intervals(spark, records):
    covering_ids = get_covering_ids(records)
    expected = [
        (key, start, end)
        for key in range(8)
        for is_covered, start, end in collapse_runs(
            (date, (key, date) in covering_ids) for date in ALL_DAYS
        )
        if is_covered
    ]
    assert rows(
        ops.join_adjacent(create_df(spark, records, SCHEMA), ["key"])
    ) == to_multiset(expected)


@given(records=intervals_strategy)
def test_overlaps_returns_each_pair_once(spark, records):
    pairs_df = ops.overlaps(create_df(spark, records, SCHEMA), ["key"], bin_days=9)
    result_df = pairs_df.select(
        least("earlier.id", "later.id"),
        greatest("earlier.id", "later.id"),
        "shared_days",
    )
    assert rows(result_df) == to_multiset(
        (left[1], right[1], len(overlap_days))
        for left, right in combinations(records, 2)
        if left[0] == right[0]
        and (
            overlap_days := set(days_between(*left[2:])) & set(days_between(*right[2:]))
        )
    )


def test_open_ended_interval_resumes_after_nested_interval(spark):
    records = [(1, 1, day("1960-01-01"), OPEN_END_DATE), (1, 2, day(10), day(10))]
    assert rows(
        ops.resolve_overlaps(create_df(spark, records, SCHEMA), ["key"], col("id"))
    ) == to_multiset(
        [
            (1, day("1960-01-01"), day(9), 1),
            (1, day(10), day(10), 2),
            (1, day(11), OPEN_END_DATE, 1),
        ]
    )


def test_repair_periods_passes_audit_and_is_idempotent(spark, awkward_source):
    repaired_df = repair_periods(
        read_table(spark, awkward_source, "declared_periods")
    ).checkpoint()
    with_ids_df = repaired_df.withColumn("period_id", xxhash64("shop_id", "valid_from"))
    assert audit_periods(with_ids_df).collect() == []
    assert rows(repair_periods(with_ids_df)) == rows(repaired_df)
