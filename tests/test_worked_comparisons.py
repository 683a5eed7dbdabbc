"""Tests for jobs that compare periods, shops or years, using hand-calculated results. Day 0 is 1 January 2021."""

import pytest

from tests.support import (
    OPEN_END_DATE,
    to_multiset,
    day,
    create_df,
    make_timestamp,
    rows,
)
from tradespan.jobs import JOBS
from tradespan.plans.quality.declared import audit_periods


def make_activity_rows(days_by_shop):
    return [
        (shop, day(offset), 1, make_timestamp(offset + 1))
        for shop, days in days_by_shop.items()
        for offset in days
    ]


@pytest.mark.parametrize("id_step", [1, 2**19, 2**40])
def test_audit_periods_handles_dense_and_sparse_ids(spark, id_step):
    cases = [
        (1, "open", day(0), day(9), []),
        (1, "open", day(0), day(40), ["overlap", "same_status"]),
        (1, "closed", day(0), day(-1), ["reversed"]),
        (1, "open", day(0), day(2), ["overlap", "same_status"]),
        (1, "closed", day(0), day(1), ["overlap"]),
        (1, "closed", day(40), day(45), ["overlap", "same_status"]),
        (1, "open", day(46), day(50), []),
        (1, "closed", day(52), day(60), ["hole"]),
        (1, "open", day(52), day(53), ["overlap", "no_current"]),
        (2, "closed", day(5), day(6), ["overlap"]),
        (2, "open", day(0), OPEN_END_DATE, []),
        (3, "Open", day(1), day(0), ["reversed", "unknown_status"]),
        (4, "open", day(0), day(0), ["no_current"]),
        (None, "open", day(0), OPEN_END_DATE, ["incomplete"]),
    ]
    records = [(index * id_step, *case[:-1]) for index, case in enumerate(cases)]
    periods_df = create_df(
        spark,
        records,
        "period_id bigint, shop_id bigint, status string, valid_from date, valid_to date",
    )
    expected = [
        (index * id_step, case[0], issue)
        for index, case in enumerate(cases)
        for issue in case[-1]
    ]
    assert rows(audit_periods(periods_df)) == to_multiset(expected)


def test_like_for_like_growth(spark, source_of):
    # Shop 1 trades every 20 days, and shop 2 twice as often in 2022. Shop 3 is closed between its two trading days.
    activity = make_activity_rows(
        {1: range(0, 400, 20), 2: [*range(0, 365, 20), 365, 375, 385, 395], 3: [0, 365]}
    )
    actual = (
        JOBS["like_for_like_growth"](spark, source_of(shop_activity=activity * 2))
        .orderBy("month_start")
        .collect()
    )
    assert len(actual) == 12 and actual[:2] == [
        (day(365), 2, 5, 4, 1.25),
        (day(396), 0, 0, 0, None),
    ]


def test_overlapping_closure_pairs(spark, source_of):
    activity = make_activity_rows(
        {1: [0, 41, 82], 2: [30, 61], 3: [81, 120], 4: [0, 41], 5: [0, 41]}
    )
    shops = [(shop, "kiosk", 7, 9 if shop <= 3 else None, None) for shop in range(1, 6)]
    actual_df = JOBS["overlapping_closure_pairs"](
        spark, source_of(shop_activity=activity, shops=shops)
    )
    assert rows(actual_df) == to_multiset([(9, 1, 2, 29, 29 / 81)])


def test_closure_waves(spark, source_of):
    # Shops 1 to 3 are transitively linked by closures one week apart. Shop 4 reopens one day too late to be linked,
    # and shop 5 is in another district.
    activity = make_activity_rows(
        {3: [0, 40], 2: [7, 47], 1: [14, 54], 4: [14, 62], 5: [0, 40]}
    )
    shops = [(shop, "kiosk", 7 if shop <= 4 else 8, None, None) for shop in range(1, 6)]
    actual_df = JOBS["closure_waves"](
        spark, source_of(shop_activity=activity, shops=shops)
    )
    assert actual_df.collect() == [(7, day(1), 3, day(53), 3, 3)]


def test_recurring_closures(spark, source_of):
    activity = make_activity_rows(
        {
            shop: [0, *range(40, gap_start, 20), gap_start, gap_start + 50]
            for shop, gap_start in ((1, 379), (2, 380))
        }
    )
    assert rows(
        JOBS["recurring_closures"](spark, source_of(shop_activity=activity))
    ) == to_multiset(
        [
            (1, day(1), day(39), None, None, True),
            (1, day(380), day(428), day(1), day(39), True),
            (2, day(1), day(39), None, None, False),
            (2, day(381), day(429), None, None, False),
        ]
    )
