"""Check that each activity row is enriched with its gap and open period using a single shuffle."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    to_multiset,
    day,
    expected_history,
    create_df,
    make_timestamp,
    query_duckdb,
    rows,
    run_with_row_metrics,
)
from tradespan import operators as ops
from tradespan.definitions import get_reference_sql
from tradespan.operators import gaps
from tradespan.plans.dimension.publishing import activity_fact_publish


def expected_facts(records, min_gap_days):
    """Yield the expected fact rows by iterating over (shop_id, date, rank) records in date and rank order."""
    history = expected_history(records, min_gap_days)
    last_date_by_shop = {}
    for shop_id, date, rank in sorted(
        records, key=lambda record: (record[1], record[2] is None, record[2])
    ):
        previous_date, last_date_by_shop[shop_id] = last_date_by_shop.get(shop_id), date
        (period,) = [
            (start, end)
            for period_shop_id, _, start, end in history
            if period_shop_id == shop_id and start <= date <= end
        ]
        yield shop_id, date, rank, previous_date, previous_date and (
            date - previous_date
        ).days, *period


def test_publishing_facts_shuffles_and_writes_activity_once(
    spark, tmp_path, source_of, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1k")
    offsets = [*range(300), *range(340, 600)]
    records = [
        (shop_id, day(offset), 1, make_timestamp(offset + 1))
        for offset in offsets
        for shop_id in range(20)
    ]
    source = source_of(shop_activity=records)
    result_df, n_shuffled_or_written = run_with_row_metrics(
        spark, tmp_path, partial(activity_fact_publish, spark, source)
    )
    assert rows(result_df) == to_multiset(
        query_duckdb(source, get_reference_sql(activity_fact_publish))[1]
    )
    assert len(records) < n_shuffled_or_written < 2.5 * len(records)


@pytest.mark.parametrize(
    ("min_gap_days", "rows_per_lane"), [(2, 4), (30, 4), (45, 4), (30, 1000)]
)
def test_facts_are_independent_of_partitioning_and_extra_columns(
    spark, monkeypatch, min_gap_days, rows_per_lane
):
    monkeypatch.setattr(gaps, "_ROWS_PER_LANE", rows_per_lane)
    random_choice, records = random.Random(3).choice, []
    # The first shop starts before 1970 to cover negative epoch days.
    for shop_id, offset in enumerate([-18_700, 0, 7, 19]):
        for _ in range(25):
            offset += random_choice([1, 1, 1, 2, 3, 29, 30, 31, 44, 45, 46])
            records += [
                (shop_id, day(offset), random_choice([None, 1, 2, 3, 4]))
                for _ in range(random_choice([1, 1, 2, 12]))
            ]
    extra_columns = {
        name: lit(name)
        for name in ("block_start", "day_mask", "first_day", "previous_day")
    }
    activity_df = create_df(
        spark, records, "shop_id bigint, trans_date date, rank int"
    ).withColumns(extra_columns)
    result_df = ops.activity_facts(
        activity_df, order=["rank"], min_gap_days=min_gap_days
    )
    assert rows(result_df) == to_multiset(
        (*fact[:3], *extra_columns, *fact[3:])
        for fact in expected_facts(records, min_gap_days)
    )
