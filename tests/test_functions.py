import pytest
from pyspark.sql.functions import col, lit

from tests.support import to_multiset, day, create_df, rows
from tradespan.functions import masks
from tradespan.functions.dates import DateRange, day_bin, overlap_day_count


def test_lowest_and_highest_bit_are_exact_around_powers_of_two(spark):
    values = {
        value
        for n in range(masks.MASK_BITS)
        for value in (2**n, 2**n + 1, 2 ** (n + 1) - 1)
    }
    mask = col("mask")
    masks_df = create_df(spark, [(0,), *zip(values)], "mask bigint")
    result_df = masks_df.select(mask, masks.lowest_bit(mask), masks.highest_bit(mask))
    expected = [
        (value, (value & -value).bit_length() - 1, value.bit_length() - 1)
        for value in values
    ]
    assert rows(result_df) == to_multiset([(0, None, None), *expected])


def test_bits_below_handles_out_of_range_positions(spark):
    columns = (
        masks.bits_below(lit(0b1011), lit(position))
        for position in (-70, 0, 2, 64, 1000)
    )
    assert spark.range(1).select(*columns).first() == (0, 0, 0b11, 0b1011, 0b1011)


def test_day_bins_have_equal_width_across_epoch(spark):
    dates = (
        "1969-12-01",
        "1969-12-02",
        "1969-12-31",
        "1970-01-01",
        "1970-01-30",
        "1970-01-31",
    )
    assert spark.range(1).select(
        *(day_bin(lit(day(date_str)), 30) for date_str in dates)
    ).first() == (-2, -1, -1, 0, 0, 1)


def test_overlap_day_count_for_touching_disjoint_and_open_ended_intervals(spark):
    def make_interval(start, end):
        return lit(day(start)), lit(end and day(end))

    counts = (
        overlap_day_count(make_interval(0, 9), other)
        for other in (
            make_interval(9, 20),
            make_interval(15, 20),
            make_interval(5, None),
        )
    )
    assert spark.range(1).select(*counts).first() == (1, 0, 5)


def test_date_range_month_and_quarter_boundaries():
    date_range = DateRange.parse("2020-11-02..2021-04-01")
    assert date_range.month_starts() == [
        day("2020-12-01"),
        *(day(f"2021-0{month}-01") for month in range(1, 5)),
    ]
    assert date_range.quarter_starts() == [day("2021-01-01"), day("2021-04-01")]
    assert str(date_range.whole_quarters()) == "2020-10-01..2021-06-30"
    assert str(DateRange.before(day("2021-03-01"), 28)) == "2021-02-01..2021-02-28"


def test_quarter_starts_raises_when_range_has_no_quarter_start():
    with pytest.raises(
        ValueError, match="no quarter starts within 2021-01-02..2021-03-31"
    ):
        DateRange(day("2021-01-02"), day("2021-03-31")).quarter_starts()


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(day(1), day(0))
