"""Parse ids, counts and dates from strings. Invalid values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_to_date, when

ISO_DATE = "yyyy-MM-dd"

# Validate the numeric fields of a date pattern, because Spark also accepts signed and five-digit years.
_FIELD_REGEXES = {"yyyy": "(?!0000)[0-9]{4}"}
_FIELD_REGEXES |= dict.fromkeys(("yy", "MM", "dd", "HH", "mm", "ss"), "[0-9]{2}")
_FIELD_REGEXES |= dict.fromkeys(("M", "d", "H", "m", "s"), "[0-9]{1,2}")


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return _when_matches(text, "[0-9]{1,18}", text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse an optional minus sign followed by 1 to 9 ASCII digits as an int."""
    return _when_matches(text, "-?[0-9]{1,9}", text.try_cast("int"))


def parse_date(text: Column, patterns: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid date that exactly matches one of the Spark datetime ``patterns``, dropping any time component."""
    if isinstance(patterns, str):
        raise TypeError(f"patterns must be a list, such as [{patterns!r}]")

    def parse(pattern: str) -> Column:
        return (
            text.try_cast("date") if pattern == ISO_DATE else try_to_date(text, pattern)
        )

    return coalesce(
        *(
            _when_matches(text, _date_pattern_to_regex(pattern), parse(pattern))
            for pattern in patterns
        )
    )


def _date_pattern_to_regex(pattern: str) -> str:
    def token_to_regex(match: re.Match) -> str:
        return (
            _FIELD_REGEXES.get(match[0], ".*")
            if match[0][0].isalpha() or match[0][0] in "'["
            else re.escape(match[0])
        )

    return re.sub(r"([A-Za-z])\1*|'[^']*'|\[.*\]|.", token_to_regex, pattern)


def _when_matches(text: Column, regex: str, value: Column) -> Column:
    return when(text.rlike(rf"\A{regex}\z"), value)
