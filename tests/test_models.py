"""Evaluate the models on holdout dates and on small synthetic logs with known patterns."""

import math
import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.support import (
    OPEN_END_DATE,
    ONE_DAY,
    to_multiset,
    day,
    days_between,
    make_timestamp,
    query_duckdb,
    rows,
)
from tradespan.plans.models.forecast import daily_volume_forecast
from tradespan.plans.models.patterns import trading_pattern_clusters
from tradespan.plans.models.regimes import volume_regime_periods
from tradespan.plans.models.risk import closure_risk_model


def get_daily_volumes(source, predicate="true"):
    """Return transaction volumes from the deduplicated activity log as {shop_id: {date: volume}}."""
    sql = f"""SELECT shop_id, trans_date, coalesce(sum(n_trans), 0) FROM (SELECT DISTINCT * FROM shop_activity)
              WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL AND {predicate} GROUP BY ALL"""
    volumes_by_shop = {}
    for shop, date, volume in query_duckdb(source, sql)[1]:
        volumes_by_shop.setdefault(shop, {})[date] = volume
    return volumes_by_shop


def filter_active_shops(volumes_by_shop, start, end):
    return {
        shop: volumes
        for shop, volumes in volumes_by_shop.items()
        if any(day(start) <= date <= day(end) for date in volumes)
    }


def truncate_source_at(source, source_of, cutoff):
    return source_of(
        shop_activity=query_duckdb(
            source, f"FROM shop_activity WHERE trans_date < '{cutoff}'"
        )[1]
    )


def make_activity_rows(shop, dates, volume_fn):
    return [(shop, date, volume_fn(date), make_timestamp(0)) for date in dates]


@pytest.mark.parametrize(
    "job",
    [
        closure_risk_model,
        daily_volume_forecast,
        trading_pattern_clusters,
        volume_regime_periods,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []


def test_risk_model_meets_holdout_auc_without_leakage(spark, sample_source, source_of):
    predictions = closure_risk_model(spark, sample_source).collect()
    positive_scores, negative_scores = (
        [row.risk for row in predictions if row.went_silent == label]
        for label in (True, False)
    )
    auc = np.mean(
        [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
    )
    assert auc > 0.8
    train_only_predictions = closure_risk_model(
        spark, truncate_source_at(sample_source, source_of, "2022-10-01")
    ).collect()
    assert {row.shop_id: row.risk for row in train_only_predictions} == pytest.approx(
        {row.shop_id: row.risk for row in predictions}
    )


def test_risk_model_scores_and_labels_active_shops(spark, awkward_source):
    quarter_dates = days_between(day("2022-10-01"), day("2022-12-31"))
    expected = {
        shop: "-" * 29
        in "".join("x" if date in volumes else "-" for date in quarter_dates)
        for shop, volumes in filter_active_shops(
            get_daily_volumes(awkward_source), "2022-09-02", "2022-09-30"
        ).items()
    }
    predictions = closure_risk_model(spark, awkward_source).collect()
    assert to_multiset(
        (row.shop_id, row.went_silent) for row in predictions
    ) == to_multiset(expected.items())
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_risk_defaults_to_one_half_without_training_data(spark, source_of):
    quarter_dates = days_between(day("2022-09-30"), day("2022-12-31"))
    dates_by_shop = {
        1: quarter_dates[::29],
        2: quarter_dates[::30],
        3: [day("2022-09-02")],
        4: [day("2022-09-01"), day("2022-10-01")],
    }
    source = source_of(
        shop_activity=[
            row
            for shop in dates_by_shop
            for row in make_activity_rows(shop, dates_by_shop[shop], lambda _: None)
        ]
    )
    assert rows(closure_risk_model(spark, source)) == to_multiset(
        [(1, 0.5, False), (2, 0.5, True), (3, 0.5, True)]
    )


def test_forecast_beats_recent_mean_baseline_without_leakage(
    spark, sample_source, source_of
):
    recent_dates = days_between(day("2023-01-04"), day("2023-01-31"))
    mean_by_shop = {
        shop: np.mean([volumes.get(date, 0) for date in recent_dates])
        for shop, volumes in get_daily_volumes(sample_source).items()
    }
    forecast_df = daily_volume_forecast(spark, sample_source)
    errors = np.array(
        [
            (row.forecast - row.actual, mean_by_shop[row.shop_id] - row.actual)
            for row in forecast_df.collect()
        ]
    )
    model_error, baseline_error = np.abs(errors).sum(axis=0)
    assert model_error < 0.6 * baseline_error
    train_only_forecast_df = daily_volume_forecast(
        spark, truncate_source_at(sample_source, source_of, "2023-02-01")
    )
    assert rows(train_only_forecast_df.drop("actual")) == rows(
        forecast_df.drop("actual")
    )


def test_forecast_covers_every_date_for_each_active_shop(spark, awkward_source):
    forecast_df = daily_volume_forecast(spark, awkward_source)
    assert rows(forecast_df.drop("forecast")) == to_multiset(
        (shop, date, volumes.get(date, 0))
        for shop, volumes in filter_active_shops(
            get_daily_volumes(awkward_source), "2023-01-04", "2023-01-31"
        ).items()
        for date in days_between(day("2023-02-01"), day("2023-02-28"))
    )
    assert all(0 <= row.forecast < math.inf for row in forecast_df.collect())


def test_forecast_captures_weekly_seasonality_with_short_and_long_histories(
    spark, source_of
):
    activity = [
        row
        for shop, open_date in enumerate(["2022-01-01", "2023-01-03", "2023-01-22"])
        for row in make_activity_rows(
            shop,
            days_between(day(open_date), day("2023-02-28")),
            lambda date: 10 * date.weekday(),
        )
    ]
    result = daily_volume_forecast(
        spark, source_of(shop_activity=activity * 2)
    ).collect()
    assert len(result) == 3 * 28
    assert [row.forecast for row in result] == pytest.approx(
        [row.actual for row in result]
    )


@pytest.mark.parametrize(
    ("tables", "unexplained_share"), [("sample", 0.25), ("awkward", 1)]
)
def test_clusters_explain_weekly_profile_variance(
    spark, request, tables, unexplained_share
):
    source = request.getfixturevalue(f"{tables}_source")
    volumes_by_shop = {
        shop: volumes
        for shop, volumes in get_daily_volumes(source, "n_trans > 0").items()
        if len(volumes) >= 28
    }
    weekday_totals = {
        shop: np.bincount(
            [date.weekday() for date in volumes],
            weights=list(volumes.values()),
            minlength=7,
        )
        for shop, volumes in volumes_by_shop.items()
    }
    result = trading_pattern_clusters(spark, source).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (shop, len(volumes_by_shop[shop]), weekday_totals[shop].argmax() + 1)
        for shop in volumes_by_shop
    )

    def sum_squared_errors(members):
        profiles = np.array(
            [
                weekday_totals[row.shop_id] / weekday_totals[row.shop_id].sum()
                for row in members
            ]
        )
        return ((profiles - profiles.mean(axis=0)) ** 2).sum()

    cluster_ids = {row.cluster_no for row in result}
    within_cluster_sse = sum(
        sum_squared_errors([row for row in result if row.cluster_no == cluster_id])
        for cluster_id in cluster_ids
    )
    assert cluster_ids <= {0, 1, 2, 3}
    assert within_cluster_sse < unexplained_share * sum_squared_errors(result)


def test_identical_profiles_share_cluster_with_fewer_profiles_than_clusters(
    spark, source_of
):
    def make_volume_fn(shop):
        return lambda date: shop * ((date.weekday() >= 5) == (shop % 2 == 0))

    activity = [
        row
        for shop in range(1, 7)
        for row in make_activity_rows(
            shop, days_between(day(0), day(139)), make_volume_fn(shop)
        )
    ]
    result = trading_pattern_clusters(
        spark, source_of(shop_activity=activity)
    ).collect()
    clusters = {row.shop_id: row.cluster_no for row in result}
    assert (
        clusters[1]
        == clusters[3]
        == clusters[5]
        != clusters[2]
        == clusters[4]
        == clusters[6]
    )


def test_regimes_detect_drops_and_gaps_but_ignore_seasonality_and_low_volume_noise(
    spark, source_of
):
    rng = random.Random(1)
    year_dates = days_between(day(0), day(364))

    def sample_volume(date):
        return round((400 if date.weekday() >= 5 else 200) * rng.uniform(0.9, 1.1))

    activity = [
        *make_activity_rows(
            1,
            year_dates[:100] + year_dates[150:200] + year_dates[215:330],
            sample_volume,
        ),
        *make_activity_rows(
            1, year_dates[100:150], lambda date: sample_volume(date) // 2
        ),
        *make_activity_rows(1, [day(207)], lambda _: 0),
        *make_activity_rows(
            2, [date for date in year_dates if date.weekday() >= 5], sample_volume
        ),
        *make_activity_rows(3, year_dates[::14], lambda _: rng.randint(1, 4)),
    ]
    periods = (
        volume_regime_periods(spark, source_of(shop_activity=activity))
        .orderBy("shop_id", "valid_from")
        .collect()
    )
    assert [(row.shop_id, row.regime) for row in periods] == [
        *(
            (1, regime)
            for regime in (
                "normal",
                "reduced",
                "normal",
                "no_trade",
                "normal",
                "no_trade",
            )
        ),
        (2, "normal"),
        (3, "normal"),
    ]
    reduced_period = periods[1]
    no_trade_period = periods[3]
    assert (
        abs(reduced_period.valid_from - day(100)).days <= 3
        and abs(reduced_period.valid_to - day(149)).days <= 3
    )
    assert reduced_period.relative_volume == pytest.approx(0.5, abs=0.06)
    assert (
        no_trade_period.valid_from,
        no_trade_period.valid_to,
        no_trade_period.volume,
    ) == (day(200), day(214), 0)


def test_regime_periods_are_contiguous_and_reconcile_with_sales(spark, awkward_source):
    sales = {
        shop: {date: n for date, n in volumes.items() if n > 0}
        for shop, volumes in get_daily_volumes(awkward_source).items()
    }
    result = (
        volume_regime_periods(spark, awkward_source)
        .orderBy("shop_id", "valid_from")
        .collect()
    )
    assert {row.shop_id for row in result} == {shop for shop in sales if sales[shop]}
    for shop, group in groupby(result, lambda row: row.shop_id):
        periods = list(group)
        assert (periods[0].valid_from, periods[-1].valid_to) == (
            min(sales[shop]),
            OPEN_END_DATE,
        )
        assert all(
            a.valid_to + ONE_DAY == b.valid_from and a.regime != b.regime
            for a, b in pairwise(periods)
        )
        for period in periods:
            period_volumes = [
                n
                for date, n in sales[shop].items()
                if period.valid_from <= date <= period.valid_to
            ]
            assert (period.trading_days, period.volume) == (
                len(period_volumes),
                sum(period_volumes),
            )
            assert (period.regime == "no_trade") == (not period_volumes)
