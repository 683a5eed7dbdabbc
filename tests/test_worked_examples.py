"""Tests for jobs on a small shared dataset, using hand-calculated results. Day 0 is 1 January 2021.

Shop 1 is closed on days 11 to 49 and shop 2 on days 21 to 99. Shop 3 never closes. Shop 4, which is missing from the
``shops`` table, is closed on days 1 to 29.
"""

import pytest
from pyspark.sql.functions import array, col, create_map, lit

from tests.support import (
    OPEN_END_DATE,
    to_multiset,
    day,
    create_df,
    create_activity_df,
    make_timestamp,
    rows,
    write_tables,
)
from tradespan import operators as ops
from tradespan.jobs import JOBS
from tradespan.operators import gaps

VOLUMES = {
    1: {0: 6, 10: 4, 50: 5},
    2: {0: 3, 20: 8, 100: 2},
    3: {5: 1, 30: 2, 55: 7},
    4: {0: 9, 30: 0},
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    activity = [
        (shop, day(offset), n, make_timestamp(offset + 1))
        for shop, days in VOLUMES.items()
        for offset, n in days.items()
    ]
    source = write_tables(
        tmp_path_factory.mktemp("estate"),
        shop_activity=[
            *activity,
            (1, day(10), 4, make_timestamp(11)),
            (None, day(400), 1, make_timestamp(401)),
        ],
        shops=[(shop, "kiosk", 7, None, None) for shop in (1, 2, 3)],
        districts=[(7, "north", 60)],
        report_dates=[
            (1, day(-1)),
            (2, day(29)),
            (3, day(29)),
            (4, day(50)),
            (5, None),
        ],
        supply_deliveries=[
            (1, 1, day(49), 2),
            (2, 1, day(-1), 2),
            (3, None, day(0), 2),
        ],
        till_receipts=[(1, 1, "app", make_timestamp(29, hours=23), make_timestamp(30))]
        * 2
        + [(2, 1, "app", make_timestamp(0), make_timestamp(0))],
        activity_corrections=[(1, 2, day(40), "upsert", 1, make_timestamp(200))],
        status_reports=[
            (1, 1, day(0), "open", make_timestamp(0)),
            (2, 1, day(5), "open", make_timestamp(5)),
            (3, 1, day(20), "refit", make_timestamp(21)),
            (4, 1, day(20), "closed", make_timestamp(20)),
            (5, 1, day(60), None, make_timestamp(60)),
        ],
        activity_csv_lines=[
            (1, "a", 1, "4,2021-01-02,1"),
            (2, "a", 2, "4,16/01/2021,1"),
            (3, "a", 3, "4,20210131,"),
        ],
    )
    return lambda job_name, **options: JOBS[job_name](spark, source, **options)


def test_activity_gaps(result):
    assert rows(
        result("activity_gaps").filter("shop_id = 1").drop("shop_id")
    ) == to_multiset(
        [
            (day(0), None, None),
            (day(10), day(0), 10),
            (day(10), day(10), 0),
            (day(50), day(10), 40),
        ]
    )


def test_activity_facts(result):
    assert rows(
        result("activity_fact_publish")
        .filter("shop_id = 1")
        .drop("shop_id", "prev_date")
    ) == to_multiset(
        [
            (day(0), 6, make_timestamp(1), None, day(0), day(10)),
            (day(10), 4, make_timestamp(11), 10, day(0), day(10)),
            (day(10), 4, make_timestamp(11), 0, day(0), day(10)),
            (day(50), 5, make_timestamp(51), 40, day(50), OPEN_END_DATE),
        ]
    )


def test_status_streaks(result):
    assert rows(result("status_streaks").drop("shop_id")) == to_multiset(
        [
            (day(0), "open", None, 0, 2, day(5)),
            (day(5), "open", "open", 0, 2, day(20)),
            (day(20), "refit", "open", 1, 2, day(60)),
            (day(60), None, "refit", 2, 2, None),
        ]
    )


def test_status_as_of(result):
    on_day_29 = [(1, "closed"), (2, "closed"), (3, "open"), (4, "closed")]
    on_day_50 = [(1, "open"), (2, "closed"), (3, "open"), (4, "open")]
    expected = [
        (date_id, *row)
        for date_id, statuses in ((2, on_day_29), (3, on_day_29), (4, on_day_50))
        for row in statuses
    ]
    assert rows(
        result("status_as_of").select("date_id", "shop_id", "status")
    ) == to_multiset(expected)


def test_quarter_calendar(result):
    assert rows(result("quarter_calendar")) == to_multiset(
        [("Q1 2021", day(0)), ("Q2 2021", day("2021-04-01"))]
    )


def test_delivery_status_lookup(result):
    actual_df = result("delivery_status_lookup").select(
        "delivery_id", "status", "valid_from", "valid_to"
    )
    assert rows(actual_df) == to_multiset(
        [(1, "closed", day(11), day(49)), (2, None, None, None), (3, None, None, None)]
    )


def test_open_shops_on_report_dates(result):
    assert rows(result("open_shops_on_report_dates")) == to_multiset(
        [(1, day(-1), 0, 0), (2, day(29), 1, 3), (3, day(29), 1, 3), (4, day(50), 3, 1)]
    )


def test_open_shops_daily(result):
    counts = {
        report_day: tuple(values)
        for report_day, *values in result("open_shops_daily").collect()
    }
    assert [counts[day(offset)] for offset in (0, 11, 30, 729)] == [
        (3, 0, 3),
        (2, 2, 0),
        (2, 2, 2),
        (4, 0, 0),
    ]


def test_estate_movement_monthly(result):
    months = (
        result("estate_movement_monthly")
        .orderBy("month_start")
        .drop("month_start")
        .take(5)
    )
    assert months == [
        (0, 4, 3, 1, 2),
        (2, 0, 0, 1, 3),
        (3, 0, 0, 0, 3),
        (3, 0, 0, 1, 4),
        (4, 0, 0, 0, 4),
    ]


def test_silent_shops_watchlist(result):
    actual_df = result("silent_shops_watchlist").select(
        "shop_id", "silent_days", "longest_gap_days"
    )
    assert rows(actual_df) == to_multiset(
        [(1, 679, 40), (2, 629, 80), (3, 674, 25), (4, 699, 30)]
    )


def test_rolling_active_shops(result):
    counts = {
        report_day: tuple(values)
        for report_day, *values in result("rolling_active_shops").collect()
    }
    expected = {
        0: (3, 3, 3),
        6: (4, 4, 4),
        7: (1, 4, 4),
        50: (1, 3, 4),
        120: (0, 1, 3),
        189: (0, 0, 1),
        190: (0, 0, 0),
    }
    assert (
        len(counts) == 730
        and {offset: counts[day(offset)] for offset in expected} == expected
    )


def test_open_shops_area_totals(result):
    assert rows(
        result("open_shops_area_totals")
        .filter(col("q_start") == day(90))
        .drop("q_start")
    ) == to_multiset(
        [
            ("district", "north", 7, 2, 1),
            ("district", None, None, 1, 0),
            ("region", "north", None, 2, 1),
            ("region", None, None, 1, 0),
            ("total", None, None, 3, 1),
        ]
    )


def test_shop_cohort_retention(result):
    actual = result("shop_cohort_retention").orderBy("q_start").collect()
    assert len(actual) == 7 and actual[:2] == [
        (day(0), day(90), 4, 3, 1),
        (day(0), day(181), 4, 4, 0),
    ]


def test_shop_quarter_uptime(result):
    actual_df = result("shop_quarter_uptime").filter(
        col("shop_id").isin(2, 3) & (col("q_start") <= day(90))
    )
    assert rows(actual_df) == to_multiset(
        [
            (2, day(0), 21, 69, 2, 21 / 90),
            (2, day(90), 81, 10, 1, 81 / 91),
            (3, day(0), 85, 0, 3, 1.0),
            (3, day(90), 91, 0, 0, 1.0),
        ]
    )


def test_shop_quarter_status_matrix(result):
    assert rows(
        result("shop_quarter_status_matrix").filter("shop_id in (2, 3)")
    ) == to_multiset(
        [(2, "open", "closed", *["open"] * 6, 2), (3, None, *["open"] * 7, 0)]
    )


def test_shop_daily_snapshot(result):
    states = {
        (shop, snapshot_date): tuple(values)
        for shop, snapshot_date, *values in result("shop_daily_snapshot").collect()
    }
    expected = {
        9: ("open", 10, 9),
        11: ("closed", 1, 1),
        49: ("closed", 39, 39),
        50: ("open", 1, 0),
    }
    assert (
        len(states) == 4 * 730 - 5
        and {offset: states[1, day(offset)] for offset in expected} == expected
    )


def test_shop_lifecycle_summary(result):
    assert rows(result("shop_lifecycle_summary")) == to_multiset(
        [
            (1, True, day(0), day(50), 3, 1, 39, 39),
            (2, True, day(0), day(100), 3, 1, 79, 79),
            (3, True, day(5), day(55), 3, 0, 0, 0),
            (4, False, day(0), day(30), 2, 1, 29, 29),
        ]
    )


def test_closure_threshold_sweep(result):
    sweep = {
        threshold: tuple(values)
        for threshold, *values in result("closure_threshold_sweep").collect()
    }
    expected = {
        2: (7, 4, 223),
        25: (5, 4, 195),
        30: (3, 3, 147),
        31: (2, 2, 118),
        80: (1, 1, 79),
        81: (0, 0, 0),
    }
    assert (
        len(sweep) == 119
        and {threshold: sweep[threshold] for threshold in expected} == expected
    )


def test_longest_closures_per_region(result):
    assert rows(result("longest_closures_per_region")) == to_multiset(
        [
            ("north", 1, 2, day(21), day(99), 79),
            ("north", 2, 1, day(11), day(49), 39),
            (None, 1, 4, day(1), day(29), 29),
        ]
    )


def test_closure_length_distribution(result):
    assert rows(result("closure_length_distribution")) == to_multiset(
        [("kiosk", 2, 2, 39, 79, 79, 59.0), ("unknown", 1, 1, 29, 29, 29, 29.0)]
    )


def test_reopening_survival_curve(result):
    # The activity log ends on day 100, so shops 3, 1 and 4 have right-censored gaps of 45, 50 and 70 days.
    assert rows(result("reopening_survival_curve")) == to_multiset(
        [(30, 6, 1, 5 / 6), (40, 5, 1, 4 / 6), (80, 1, 1, 0.0)]
    )


def test_district_peak_closures(result):
    assert result("district_peak_closures").collect() == [(7, 2, day(21), 29)]


def test_reopening_recovery(result):
    actual_df = result("reopening_recovery").drop("closed_from", "closed_to")
    assert rows(actual_df) == to_multiset(
        [(1, 10, 5, 0.5), (2, 11, 2, 2 / 11), (4, 9, 0, 0.0)]
    )


def test_closure_lost_trade(result, either_join):
    assert rows(result("closure_lost_trade")) == to_multiset(
        [
            (1, day(11), day(49), 10, 3 + 1, 8 + 2, 25.0),
            (2, day(21), day(99), 11, 10 + 1, 5 + 2 + 7, 14.0),
            (4, day(1), day(29), 9, 0, 0, None),
        ]
    )


def test_activity_receipt_reconciliation(result):
    assert rows(
        result("activity_receipt_reconciliation").drop("shop_id")
    ) == to_multiset(
        [
            (day(0), 6, 1, "differs"),
            (day(10), 4, None, "no_receipts"),
            (day(30), None, 1, "not_logged"),
            (day(50), 5, None, "no_receipts"),
        ]
    )


def test_doubtful_closures(result):
    assert rows(result("doubtful_closures")) == to_multiset(
        [(1, day(11), day(49), 1, 20, True), (2, day(21), day(99), 1, 60, False)]
    )


def test_reported_status_agreement(result):
    non_null_status_rows = [
        ("open", "open", 11),
        ("open", "closed", 9),
        ("refit", "closed", 30),
        ("refit", "open", 10),
    ]
    assert rows(result("reported_status_agreement").drop("n_shops")) == to_multiset(
        [*non_null_status_rows, (None, "open", 670)]
    )


def test_shop_feeds_consolidation(result):
    assert rows(
        result("shop_feeds_consolidation").filter("shop_id in (1, 4)")
    ) == to_multiset(
        [
            (1, "open", day(0), OPEN_END_DATE, 3, 2, 0),
            (4, "open", day(0), OPEN_END_DATE, 2, 0, 2),
        ]
    )


def test_activity_gaps_preserves_columns_and_breaks_ties_across_buckets(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(gaps, "_ROWS_PER_LANE", 3)
    records = [(1, day(0), 5)] + [
        (1, day(9), rank) for rank in (None, 2, 2, 2, *range(3, 30))
    ]
    activity_df = create_df(spark, records, "shop_id bigint, trans_date date, rank int")
    activity_df = activity_df.withColumns(
        {"a.b": col("rank"), "tags": create_map(lit("rank"), "rank")}
    )
    actual = ops.activity_gaps(activity_df, order=["rank"]).collect()
    assert all(row["a.b"] == row.tags["rank"] == row.rank for row in actual)
    zero_gap_rows = [(rank, 0) for rank in (None, 2, 2, *range(3, 30))]
    assert to_multiset((row.rank, row.gap_days) for row in actual) == to_multiset(
        [(5, None), (2, 9), *zero_gap_rows]
    )


def test_attach_periods_preserves_arbitrary_fact_columns(spark, either_join):
    facts_df = create_activity_df(spark, [(1, day(5))] * 50).withColumns(
        {"a.b": lit(1), "tags": array(create_map())}
    )
    actual_df = ops.attach_periods(
        facts_df,
        ops.status_history(create_activity_df(spark, [(1, day(0)), (1, day(40))])),
        "trans_date",
    )
    assert actual_df.collect() == [(1, day(5), 1, [{}], "closed", day(1), day(39))] * 50
