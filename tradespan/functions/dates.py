"""Date arithmetic helpers that are independent of the session time zone."""

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    format_string,
    greatest,
    least,
    lit,
    quarter,
    sequence,
    transform,
    unix_date,
    weekday,
)

EPOCH = dt.date(1970, 1, 1)
DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> "DateRange":
        """Parse a range such as ``2021-01-01..2022-12-31``."""
        first, last = text.split("..")
        return cls(dt.date.fromisoformat(first), dt.date.fromisoformat(last))

    @classmethod
    def year(cls, year: int) -> "DateRange":
        """Return the range covering a calendar year."""
        return cls(dt.date(year, 1, 1), dt.date(year, 12, 31))

    @classmethod
    def starting(cls, day: dt.date, n_days: int) -> "DateRange":
        """Return the range of ``n_days`` days starting on ``day``."""
        return cls(day, day + dt.timedelta(n_days - 1))

    @classmethod
    def before(cls, day: dt.date, n_days: int) -> "DateRange":
        """Return the range of ``n_days`` days ending the day before ``day``."""
        return cls.starting(day - dt.timedelta(n_days), n_days)

    def contains(self, column: str) -> Column:
        """Check whether the date in ``column`` is within the range."""
        return col(column).between(self.first, self.last)

    def as_array(self) -> Column:
        """Return an array column of all dates in the range."""
        return day_sequence(lit(self.first), lit(self.last))

    def month_starts(self) -> list[dt.date]:
        """Return the month start dates within the range."""
        years = range(self.first.year, self.last.year + 1)
        starts = (dt.date(year, month, 1) for year in years for month in range(1, 13))
        return [day for day in starts if self.first <= day <= self.last]

    def quarter_starts(self) -> list[dt.date]:
        """Return the calendar quarter start dates in the range. Raise if there are none: quarterly reports need one."""
        starts = [day for day in self.month_starts() if day.month % 3 == 1]
        if not starts:
            raise ValueError(f"no quarter starts within {self}")
        return starts

    def whole_quarters(self) -> "DateRange":
        """Return the range expanded to calendar quarter boundaries."""
        first_month = self.first.month - (self.first.month - 1) % 3
        last_month = self.last.month + -self.last.month % 3
        _, last_day = calendar.monthrange(self.last.year, last_month)
        return DateRange(
            dt.date(self.first.year, first_month, 1),
            dt.date(self.last.year, last_month, last_day),
        )


def date_array(dates: list[dt.date]) -> Column:
    """Return ``dates`` as an array literal."""
    return lit(dates).cast("array<date>")


def day_sequence(first: Column | str, last: Column | str) -> Column:
    """Return an array of the dates from ``first`` to ``last``, inclusive."""
    # Use epoch days because date sequences step through timestamps in the session time zone.
    return transform(
        sequence(unix_date(first), unix_date(last)),
        lambda day: date_from_unix_date(day),
    )


def day_count(first: Column | str, last: Column | str) -> Column:
    """Count the days from ``first`` to ``last``, inclusive."""
    return datediff(last, first) + 1


def overlap_day_count(
    left: tuple[Column | str, Column | str], right: tuple[Column | str, Column | str]
) -> Column:
    """Count the overlapping days of two (first, last) intervals. A null endpoint is treated as unbounded."""
    return greatest(
        day_count(greatest(left[0], right[0]), least(left[1], right[1])), lit(0)
    )


def quarter_end(quarter_start: Column | str) -> Column:
    """Return the last day of the quarter that begins on ``quarter_start``."""
    return date_sub(add_months(quarter_start, 3), 1)


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, such as ``Q1 2021``."""
    return format_string("Q%d %d", quarter(day), F.year(day))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday number, where Monday is 1 and Sunday is 7."""
    return weekday(day) + 1


def start_of_day(day: dt.date) -> Column:
    """Return the start of ``day`` as a timestamp without time zone."""
    return lit(day).cast("timestamp_ntz")


def day_bin(day: Column | str, width: int) -> Column:
    """Return the index of the ``width``-day bin containing ``day``, counted from the Unix epoch."""
    return floor(unix_date(day) / width)
