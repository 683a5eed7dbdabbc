"""Test that refreshes, backfills and corrections are idempotent and safe to interrupt."""

import random

import pytest

from tests.support import (
    OPEN_END_DATE,
    Stopped,
    to_multiset,
    day,
    expected_history,
    create_df,
    create_activity_df,
    make_timestamp,
    rows,
    stop_before_commit,
)
from tradespan.plans.loading.daily import activity_daily_compaction
from tradespan.plans.maintenance import corrections
from tradespan.plans.maintenance.refresh import backfill, refresh_dimension
from tradespan.plans.maintenance.stored_dimension import StoredDimension
from tradespan.plans.maintenance.versions import dimension_bitemporal
from tradespan.plans.quality.declared import period_table_repair
from tradespan.sources.inputs import SCHEMAS, read_table
from tradespan.sources.stored import StoredTable

# Five shops, each closed between two trading days.
INITIAL_ACTIVITY = [(shop, day(offset)) for shop in range(1, 6) for offset in (0, 70)]


@pytest.fixture
def dimension(spark, tmp_path):
    stored_dimension = StoredDimension(spark, str(tmp_path))
    stored_dimension.rebuild(create_activity_df(spark, INITIAL_ACTIVITY))
    return stored_dimension


def test_late_arriving_rows_shorten_split_and_remove_closures_and_shift_start_dates(
    spark, dimension
):
    late_rows = [
        (1, day(10)),
        (2, day(35)),
        (3, day(25)),
        (3, day(50)),
        (4, day(-5)),
        (6, day(0)),
    ]
    refreshed_df = refresh_dimension(dimension, create_activity_df(spark, late_rows))
    assert rows(refreshed_df.drop("change_kind")) == expected_history(
        INITIAL_ACTIVITY + late_rows
    )
    assert rows(
        refreshed_df.filter("shop_id = 1").select("valid_from", "change_kind")
    ) == to_multiset([(day(0), "updated"), (day(11), "inserted"), (day(70), "kept")])
    rerun_df = refresh_dimension(dimension, create_activity_df(spark, late_rows))
    assert rows(rerun_df) == to_multiset(
        (*period, "kept") for period in expected_history(INITIAL_ACTIVITY + late_rows)
    )


def test_stored_dimension_rejects_mismatched_threshold(spark, tmp_path, dimension):
    with pytest.raises(ValueError, match="built with min_gap_days=30"):
        StoredDimension(spark, str(tmp_path), min_gap_days=31)


def test_backfill_does_not_double_count_interrupted_year(spark, tmp_path):
    activity_df = create_activity_df(
        spark,
        [
            (1, day(date_str))
            for date_str in ("2018-12-31", "2019-01-01", "2019-01-01", "2021-01-01")
        ],
    )
    path = str(tmp_path / "dimension")
    with stop_before_commit("dimension", 2), pytest.raises(Stopped):
        backfill(activity_df, path)
    assert StoredTable(spark, path).progress["years_done"] == [2018]
    assert rows(backfill(activity_df, path).table.read()) == to_multiset(
        [
            (1, "open", day("2018-12-31"), day("2019-01-01"), day("2019-01-01"), 2),
            (1, "closed", day("2019-01-02"), day("2020-12-31"), None, 0),
            (1, "open", day("2021-01-01"), OPEN_END_DATE, day("2021-01-01"), 1),
        ]
    )
    assert backfill(activity_df, path).table.version == 3


def test_resumed_backfill_includes_rows_that_arrived_between_runs(spark, tmp_path):
    initial_rows = [(1, day(0)), (1, day(40)), (2, day(0)), (1, day(400))]
    backfill(create_activity_df(spark, initial_rows), str(tmp_path), pause_after=1)
    all_rows = [*initial_rows, (1, day(19)), (1, day(40)), (3, day(5))]
    dimension = backfill(create_activity_df(spark, all_rows), str(tmp_path))
    assert rows(dimension.periods()) == expected_history(all_rows)
    first_periods_df = (
        dimension.table.read()
        .filter("valid_from < '2021-02-01'")
        .select("shop_id", "active_days")
    )
    assert rows(first_periods_df) == to_multiset([(1, 3), (2, 1), (3, 1)])


def test_incremental_merge_matches_full_rebuild_for_any_batch_start(spark, tmp_path):
    rng = random.Random(1)
    all_rows = [
        (shop, day(rng.randrange(300))) for shop in range(300) for _ in range(6)
    ]
    dimension = StoredDimension(spark, str(tmp_path))
    dimension.rebuild(create_activity_df(spark, all_rows))
    for start_offset in (320, 200, 100):
        batch = [
            (shop, day(start_offset + rng.choice([0, 0, 1, 45])))
            for shop in range(50, 350)
        ]
        dimension.add_activity(create_activity_df(spark, batch))
        all_rows += batch
    assert rows(dimension.periods()) == expected_history(all_rows)


def test_restatement_updates_only_corrected_shops(spark, dimension):
    changes = [
        (1, day(0), "delete"),
        (1, day(70), "delete"),
        (2, day(35), "upsert"),
        (9, day(1), "upsert"),
    ]
    records = [(n, *change, 1, make_timestamp(99)) for n, change in enumerate(changes)]
    corrections_df = create_df(spark, records, SCHEMAS["activity_corrections"])
    uncorrected_shop_row = (3, day(35))
    corrections.restate_corrected_shops(
        dimension,
        create_activity_df(spark, [*INITIAL_ACTIVITY, uncorrected_shop_row]),
        corrections_df,
    )
    assert rows(dimension.periods()) == expected_history(
        [*INITIAL_ACTIVITY[2:], (2, day(35)), (9, day(1))]
    )


def test_apply_corrections_is_idempotent(spark, source_of, tmp_path):
    source = source_of(
        shop_activity=[
            (1, day(offset), 5, make_timestamp(99)) for offset in (0, 1, 40)
        ],
        activity_corrections=[
            (1, 1, day(0), "delete", None, make_timestamp(99)),
            (2, 1, day(0), "upsert", None, make_timestamp(99)),
            (3, 1, day(40), "delete", None, make_timestamp(99)),
            (4, 1, day(40), "upsert", 7, make_timestamp(98)),
            (5, 1, day(1), "DELETE", None, make_timestamp(99)),
            (6, None, day(1), "delete", None, make_timestamp(99)),
        ],
    )
    expected = to_multiset([(1, day(0), None, True), (1, day(1), 5, False)])
    assert (
        rows(
            corrections.activity_apply_corrections(spark, source, output=str(tmp_path))
        )
        == expected
    )
    daily_table = StoredTable(spark, str(tmp_path / "daily"))
    corrections.apply_corrections(
        daily_table, read_table(spark, source, "activity_corrections")
    )
    assert rows(daily_table.read()) == expected
    rejected_df = StoredTable(spark, str(tmp_path / "rejected_corrections")).read()
    assert rows(rejected_df.select("correction_id", "reason")) == to_multiset(
        [(5, "change_type"), (6, "shop_id")]
    )


def test_compaction_overwrites_table_and_quarantines_incomplete_rows(
    spark, source_of, tmp_path
):
    incomplete_row = (None, day(0), 1, make_timestamp(1))
    for activity in (
        [(2, day(50), 1, make_timestamp(51))],
        [(1, day(0), 3, make_timestamp(1))] * 2 + [incomplete_row],
    ):
        daily_df = activity_daily_compaction(
            spark, source_of(shop_activity=activity), output=str(tmp_path)
        )
    assert daily_df.collect() == [
        (1, day(0), 2, 1, 3, make_timestamp(1), make_timestamp(1))
    ]
    assert StoredTable(spark, str(tmp_path / "incomplete_rows")).read().collect() == [
        incomplete_row
    ]


def test_repair_quarantines_invalid_periods(spark, source_of, tmp_path):
    invalid_row = (1, 1, "tbc", day(5), day(0))
    assert (
        period_table_repair(
            spark, source_of(declared_periods=[invalid_row]), output=str(tmp_path)
        ).collect()
        == []
    )
    quarantined_df = StoredTable(spark, str(tmp_path / "unusable_periods")).read()
    assert quarantined_df.collect() == [(*invalid_row, ["reversed", "unknown_status"])]


def test_superseded_then_restored_period_has_two_bitemporal_versions(spark, source_of):
    arrivals = [
        (day(-100), make_timestamp(-99)),
        (day(-50), make_timestamp(1)),
        (day(-75), make_timestamp("2021-04-01")),
    ]
    versions_df = dimension_bitemporal(
        spark,
        source_of(
            shop_activity=[(1, date, 1, loaded_at) for date, loaded_at in arrivals]
        ),
    )
    continuous_df = versions_df.filter(
        (versions_df["valid_from"] == day(-100))
        & (versions_df["valid_to"] == OPEN_END_DATE)
    )
    assert rows(continuous_df.select("known_from", "known_to")) == to_multiset(
        [(day("2021-01-01"), day("2021-03-31")), (day("2021-07-01"), OPEN_END_DATE)]
    )
