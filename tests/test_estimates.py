"""Check sketch-based and sample-based estimates against exact counts."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support import to_multiset, day, make_timestamp, query_duckdb, rows
from tradespan import operators as ops
from tradespan.plans.dimension.core import shops_with_closed_periods
from tradespan.plans.estimates import sketches
from tradespan.plans.estimates.sampling import sampled_closure_estimate


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_approx_active_shops_is_within_tolerance_of_exact_counts(
    spark, request, tables
):
    source = request.getfixturevalue(f"{tables}_source")
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', date_trunc('{grain}', trans_date)::DATE, count(*), count(DISTINCT shop_id)
            FROM shop_activity WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL GROUP BY 2"""
        for grain in ("month", "quarter", "year")
    )
    estimates = sorted(sketches.approx_active_shops(spark, source).collect())
    for estimate, exact in zip(
        estimates, sorted(query_duckdb(source, exact_sql)[1]), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.approx_shops == pytest.approx(exact[3], rel=0.05)


def test_sketches_have_bounded_size_and_do_not_double_count_shops(spark):
    activity_df = spark.range(300_000).selectExpr(
        "id % 200000 AS shop_id", "make_date(2021, 1 + id div 150000, 1) AS trans_date"
    )
    monthly_df = sketches.build_monthly_sketches(activity_df)
    assert monthly_df.agg(F.max(length("shops"))).first()[0] < 17_000
    yearly_row = sketches.roll_up_sketches(monthly_df).filter("grain = 'year'").first()
    assert yearly_row.approx_shops == pytest.approx(200_000, rel=0.03)


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark, source_of):
    shop_ids = [-1] * 100 + [-2] * 99 + list(range(9801)) + [None] * 500
    source = source_of(
        till_receipts=[
            (n, shop_id, None, None, make_timestamp(0))
            for n, shop_id in enumerate(shop_ids)
        ]
    )
    assert sketches.approx_heavy_shops(spark, source).collect() == [(-1, 100, 10_000)]


@pytest.mark.parametrize("n_entities", [1, 11, 200_001])
def test_sample_has_exact_size_and_keeps_all_rows_per_entity(spark, n_entities):
    sample = ops.sample_entities(
        spark.range(2 * n_entities).selectExpr("id div 2 AS key"), "key", one_in=10
    )
    assert (sample.n_entities, sample.n_drawn) == (
        n_entities,
        math.ceil(n_entities / 10),
    )
    assert sample.rows.groupBy("key").count().groupBy("count").count().collect() == [
        (2, sample.n_drawn)
    ]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(n_partitions, seed):
        return rows(
            ops.sample_entities(
                spark.range(300, numPartitions=n_partitions), "id", 10, seed
            ).rows
        )

    assert (
        collect_sample(1, seed=0)
        == collect_sample(7, seed=0)
        != collect_sample(7, seed=1)
    )


def test_closure_estimate_is_within_margin_of_error(spark, sample_source):
    estimate = sampled_closure_estimate(spark, sample_source).first()
    exact = shops_with_closed_periods(spark, sample_source).first()[0]
    assert abs(estimate.estimate - exact) <= 2 * estimate.n_shops / math.sqrt(
        estimate.n_sampled
    )


@pytest.mark.parametrize(
    ("gap", "expected"), [(29, (25, 3, 0, 0.0)), (30, (25, 3, 3, 25.0))]
)
def test_sampling_causes_no_false_or_missed_closures(spark, source_of, gap, expected):
    activity = [
        (shop_id, day(gap * n), 1, make_timestamp(0))
        for shop_id in [None, *range(25)]
        for n in range(20)
    ]
    source = source_of(shop_activity=[*activity, (99, None, 1, make_timestamp(0))])
    assert rows(sampled_closure_estimate(spark, source)) == to_multiset([expected])


def test_closure_estimate_without_shops_is_zero(spark, empty_source):
    assert sampled_closure_estimate(spark, empty_source).collect() == [(0, 0, 0, 0.0)]
