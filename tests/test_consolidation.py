"""Tests for consolidating feeds with different schemas. The malformed values are synthetic test data."""

import pytest

from tests.support import (
    OPEN_END_DATE,
    to_multiset,
    day,
    create_df,
    make_timestamp,
    rows,
)
from tradespan.plans.loading.consolidation import (
    Feed,
    UnreadableFeedError,
    consolidate_feeds,
)
from tradespan.sources.csv_feed import CsvLayout
from tradespan.sources.stored import StoredTable, read_stored


@pytest.fixture
def feeds(spark, tmp_path):
    (tmp_path / "office.csv").write_text(
        "Tag,Filiale,Bons\n01.03.2021,007,1\n31.02.2021,7,1\n"
    )
    text_df = create_df(
        spark, [("7", "20210101"), ("seven", "20210102")], "store string, day string"
    )
    till_df = create_df(
        spark,
        [(7, make_timestamp(0, hours=23)), (7, make_timestamp(3)), (7, None)],
        "site int, rung_at timestamp_ntz",
    )
    layout = CsvLayout(["Filiale", "Tag", "Bons"], ["dd.MM.yyyy"])
    return {
        "text": Feed.from_table(text_df, "store", "day", ["yyyyMMdd"]),
        "till": Feed.from_table(till_df, "site", "rung_at"),
        "office": Feed.from_files(spark, f"{tmp_path}/office.csv", layout),
    }


def test_consolidates_feeds_and_quarantines_invalid_rows(spark, feeds, tmp_path):
    assert rows(
        consolidate_feeds(feeds, f"{tmp_path}/out", lenient=True)
    ) == to_multiset(
        [
            (7, "open", day(0), day(3), 1, 2, 0),
            (7, "closed", day(4), day(58), 0, 0, 0),
            (7, "open", day(59), OPEN_END_DATE, 0, 0, 1),
        ]
    )
    rejected_df = read_stored(spark, f"{tmp_path}/out/unusable_rows")
    assert rows(rejected_df.drop("record")) == to_multiset(
        [("text", "shop_id"), ("till", "incomplete"), ("office", "date")]
    )
    assert (
        rejected_df.filter("feed = 'text'").first().record
        == '{"store":"seven","day":"20210102"}'
    )


def test_default_mode_raises_on_malformed_values_but_not_nulls(spark, feeds, tmp_path):
    for name in ("text", "office"):
        with pytest.raises(UnreadableFeedError, match=name):
            consolidate_feeds({name: feeds[name]}, f"{tmp_path}/out")
    assert not StoredTable(spark, f"{tmp_path}/out/dimension").exists
    assert consolidate_feeds({"till": feeds["till"]}, f"{tmp_path}/out").collect() == [
        (7, "open", day(0), OPEN_END_DATE, 2)
    ]
