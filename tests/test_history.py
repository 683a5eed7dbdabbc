"""Example-based and property-based tests for the shop status dimension."""

import datetime as dt
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    OPEN_END_DATE,
    to_multiset,
    day,
    expected_history,
    create_df,
    create_activity_df,
    make_timestamp,
    rows,
)
from tradespan import DateRange
from tradespan import operators as ops
from tradespan.plans.dimension import core, steps, variants

TRADING_DAYS = {
    1: ["2021-01-01", "2021-01-30"],
    2: ["2021-01-01", "2021-01-31"],
    3: ["2021-01-01", "2021-02-01"],
    4: ["2021-03-31", "2021-07-01", "2021-07-01", "2021-07-01", "2021-07-02"],
    5: ["2021-04-01", "2021-05-15", "2021-10-02", "2021-10-03"],
    6: ["2021-12-31"],
    7: ["2021-01-01", "2021-02-10"],
}
ZERO_TRANSACTION_ROW = (7, day("2021-01-21"), 0, make_timestamp(0))
INCOMPLETE_ROWS = [
    (None, day(0), 1, make_timestamp(0)),
    (None, day(90), 1, make_timestamp(0)),
    (8, None, 1, make_timestamp(0)),
]

EXPECTED_DIMENSION = [
    (1, "open", day("2021-01-01"), OPEN_END_DATE),
    (2, "open", day("2021-01-01"), day("2021-01-01")),
    (2, "closed", day("2021-01-02"), day("2021-01-30")),
    (2, "open", day("2021-01-31"), OPEN_END_DATE),
    (3, "open", day("2021-01-01"), day("2021-01-01")),
    (3, "closed", day("2021-01-02"), day("2021-01-31")),
    (3, "open", day("2021-02-01"), OPEN_END_DATE),
    (4, "open", day("2021-03-31"), day("2021-03-31")),
    (4, "closed", day("2021-04-01"), day("2021-06-30")),
    (4, "open", day("2021-07-01"), OPEN_END_DATE),
    (5, "open", day("2021-04-01"), day("2021-04-01")),
    (5, "closed", day("2021-04-02"), day("2021-05-14")),
    (5, "open", day("2021-05-15"), day("2021-05-15")),
    (5, "closed", day("2021-05-16"), day("2021-10-01")),
    (5, "open", day("2021-10-02"), OPEN_END_DATE),
    (6, "open", day("2021-12-31"), OPEN_END_DATE),
    (7, "open", day("2021-01-01"), OPEN_END_DATE),
]


@st.composite
def logs(draw, threshold):
    """Generate activity logs with gaps biased towards the threshold. Some logs span the Unix epoch."""
    gap_strategy = st.sampled_from(
        [0, 1, threshold - 1, threshold, threshold + 1]
    ) | st.integers(0, 3 * threshold)
    shop_strategy = st.tuples(
        st.dates(dt.date(1969, 9, 1), dt.date(1970, 3, 1)),
        st.lists(gap_strategy, max_size=12),
    )
    return [
        (shop_id, start + dt.timedelta(offset))
        for shop_id, (start, gaps) in enumerate(
            draw(st.lists(shop_strategy, min_size=30, max_size=30))
        )
        for offset in accumulate(gaps, initial=0)
    ]


@pytest.fixture
def source(source_of):
    activity = [
        (shop, day(date_str), 5, make_timestamp(0))
        for shop, dates in TRADING_DAYS.items()
        for date_str in dates
    ]
    return source_of(
        shop_activity=[*reversed(activity), ZERO_TRANSACTION_ROW, *INCOMPLETE_ROWS]
    )


def test_dimension_is_sorted_by_shop_and_valid_from(spark, source):
    assert core.shop_dimension_from_table(spark, source).collect() == EXPECTED_DIMENSION


def test_counts_shops_with_closures_and_shops_open_at_quarter_start(spark, source):
    assert core.shops_with_closed_periods(spark, source).collect() == [(4,)]
    counts = core.shops_open_at_quarter_start(spark, source).collect()
    assert [row.num_shops_open for row in counts] == [4, 5, 5, 5, 7, 7, 7, 7]


def test_omits_quarters_with_no_open_shops(spark, source):
    counts_df = core.shops_open_at_quarter_start(
        spark, source, days=DateRange.parse("2020-10-01..2021-03-31")
    )
    assert counts_df.collect() == [(day("2021-01-01"), 4)]


def test_preview_limit_can_truncate_shop_history(spark, source):
    assert core.dimension_preview(spark, source, n_rows=3).collect() == [
        (n + 1, *EXPECTED_DIMENSION[n]) for n in range(3)
    ]


def test_idle_days_variant_keeps_shop_open_over_thirty_day_gap(spark, source):
    expected = [row for row in EXPECTED_DIMENSION if row[0] != 2] + [
        (2, "open", day("2021-01-01"), OPEN_END_DATE)
    ]
    assert rows(variants.status_history_idle_days(spark, source)) == to_multiset(
        expected
    )


def test_positive_days_variant_ignores_zero_transaction_rows(spark, source):
    closure = (7, "closed", day("2021-01-02"), day("2021-02-09"))
    assert closure in rows(variants.status_history_positive_days(spark, source))


def test_gap_labelled_runs_marks_first_day_after_gap_as_closed(spark, source):
    assert rows(
        variants.gap_labelled_runs(spark, source).filter("shop_id in (2, 5)")
    ) == to_multiset(
        [
            (2, "open", day("2021-01-01"), day("2021-01-01")),
            (2, "closed", day("2021-01-31"), OPEN_END_DATE),
            (5, "open", day("2021-04-01"), day("2021-04-01")),
            (5, "closed", day("2021-05-15"), day("2021-10-02")),
            (5, "open", day("2021-10-03"), OPEN_END_DATE),
        ]
    )


def test_history_as_of_closes_shop_on_thirtieth_inactive_day_and_ignores_future_rows(
    spark,
):
    activity_df = create_activity_df(spark, [(1, day(0)), (1, day(31)), (2, day(1))])
    assert rows(ops.history_as_of(activity_df, day(30))) == to_multiset(
        [
            (1, "open", day(0), day(0)),
            (1, "closed", day(1), OPEN_END_DATE),
            (2, "open", day(1), OPEN_END_DATE),
        ]
    )


@pytest.mark.parametrize("threshold", [1, 0, -30, 29.5, None])
@pytest.mark.parametrize(
    "job",
    [
        core.shop_dimension_from_table,
        steps.closed_periods,
        variants.status_history_adaptive_threshold,
    ],
)
def test_rejects_threshold_below_two_or_non_integer(
    spark, empty_source, job, threshold
):
    with pytest.raises(ValueError, match="at least 2"):
        job(spark, empty_source, min_gap_days=threshold)


def test_rejects_keys_passed_as_string(spark):
    with pytest.raises(TypeError, match="list of column names"):
        ops.status_history(create_activity_df(spark, []), keys="shop_id")


def test_history_handles_min_and_max_dates(spark):
    min_date = dt.date(1, 1, 1)
    assert rows(
        ops.status_history(
            create_activity_df(spark, [(1, min_date), (1, OPEN_END_DATE)])
        )
    ) == to_multiset(
        [
            (1, "open", min_date, min_date),
            (1, "closed", dt.date(1, 1, 2), dt.date(9999, 12, 30)),
            (1, "open", OPEN_END_DATE, OPEN_END_DATE),
        ]
    )


def test_history_supports_composite_string_keys_and_timestamps(spark):
    events = [
        ("a", "x", make_timestamp(0, hours=23)),
        ("a", "x", make_timestamp(3)),
        ("a", "y", make_timestamp(1)),
        ("a", None, make_timestamp(1)),
    ]
    logins_df = create_df(spark, events, "user string, app string, at timestamp_ntz")
    history_df = ops.status_history(logins_df, ["user", "app"], "at", min_gap_days=3)
    assert rows(history_df) == to_multiset(
        [
            ("a", "x", "open", day(0), day(0)),
            ("a", "x", "closed", day(1), day(2)),
            ("a", "x", "open", day(3), OPEN_END_DATE),
            ("a", "y", "open", day(1), OPEN_END_DATE),
        ]
    )
    assert ops.entities_with_closures(history_df, ["user", "app"]).collect() == [(1,)]


@pytest.mark.parametrize("threshold", [2, 30, 33])
@given(data=st.data())
def test_history_matches_day_by_day_reference(spark, threshold, data):
    records = data.draw(logs(threshold))
    assert rows(
        ops.status_history(create_activity_df(spark, records), min_gap_days=threshold)
    ) == expected_history(records, threshold)


@given(records=logs(30))
def test_timeline_collapsed_to_scd2_matches_history(spark, records):
    timeline_df = ops.status_timeline(create_activity_df(spark, records)).distinct()
    assert rows(
        ops.collapse_to_scd2(timeline_df, ["shop_id"], "event_date")
    ) == expected_history(records)


@given(records=logs(30), rng=st.randoms(use_true_random=True))
def test_extend_history_matches_full_rebuild_for_any_arrival_order(spark, records, rng):
    shuffled = rng.sample(records, len(records))
    existing_spells_df, new_spells_df = (
        ops.activity_spells(create_activity_df(spark, batch))
        for batch in (shuffled[::2], shuffled[1::2])
    )
    extended_df = ops.extend_history(
        ops.spell_periods(existing_spells_df), new_spells_df
    )
    assert rows(extended_df.drop("last_active")) == expected_history(records)
