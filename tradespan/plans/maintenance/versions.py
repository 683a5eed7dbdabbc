"""Point-in-time versions of the dimension. Backdated closures and late-arriving rows change history between builds."""

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, datediff, map_from_arrays

from tradespan import operators as ops
from tradespan.functions.dates import DateRange, date_array
from tradespan.rules import (
    END_OF_TIME,
    MIN_GAP_DAYS,
    OPEN,
    PERIOD_COLUMNS,
    REPORT_RANGE,
)
from tradespan.sources.inputs import read_activity

_BUILD_RANGE = DateRange(dt.date(2021, 1, 1), dt.date(2023, 4, 1))


def dimension_change_set(
    spark: SparkSession,
    source: str,
    *,
    old_build: dt.date = dt.date(2022, 10, 1),
    new_build: dt.date = dt.date(2022, 11, 1),
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return the inserts, updates and deletes between the ``old_build`` and ``new_build`` versions of the dimension."""
    if old_build >= new_build:
        raise ValueError(
            f"the new build, {new_build}, must be later than the old one, {old_build}"
        )
    builds = _build_dimension_versions(
        spark, source, [old_build, new_build], min_gap_days
    )
    return ops.compare_versions(builds, col("build_day") == new_build).dropna(
        subset="change_kind"
    )


def dimension_bitemporal(
    spark: SparkSession,
    source: str,
    *,
    builds: DateRange = _BUILD_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return all period versions across the quarterly builds, with system time in ``known_from`` and ``known_to``."""
    build_days = builds.quarter_starts()
    known_to_days = [
        next_build - dt.timedelta(1) for _, next_build in pairwise(build_days)
    ] + [END_OF_TIME]
    known_to_by_build = map_from_arrays(
        date_array(build_days), date_array(known_to_days)
    )
    versions = _build_dimension_versions(
        spark, source, build_days, min_gap_days
    ).withColumns(
        {
            "known_from": col("build_day"),
            "known_to": known_to_by_build[col("build_day")],
        }
    )
    return ops.join_adjacent(
        versions, ["shop_id", *PERIOD_COLUMNS], "known_from", "known_to"
    )


def quarter_counts_restated(
    spark: SparkSession,
    source: str,
    *,
    days: DateRange = REPORT_RANGE,
    reported_after_days: int = 7,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return each quarter's first-reported and restated open shop counts, with the number of shops removed and added."""
    quarters = days.quarter_starts()
    report_days = [day + dt.timedelta(reported_after_days) for day in quarters]
    builds = _build_dimension_versions(
        spark, source, [*report_days, END_OF_TIME], min_gap_days
    )
    open_flags = (
        ops.periods_on(builds.filter(col("status") == OPEN), quarters, "q_start")
        .groupBy("shop_id", "q_start")
        .agg(
            bool_or(datediff("build_day", "q_start") == reported_after_days).alias(
                "then"
            ),
            bool_or(col("build_day") == END_OF_TIME).alias("now"),
        )
    )
    was_open, is_open = col("then"), col("now")
    conditions = {
        "first_reported": was_open,
        "restated": is_open,
        "n_removed": was_open & ~is_open,
        "n_added": is_open & ~was_open,
    }
    return ops.counts_on(open_flags, "q_start", quarters, conditions)


def _build_dimension_versions(
    spark: SparkSession, source: str, build_days: list[dt.date], min_gap_days: int
) -> DataFrame:
    return ops.history_builds(
        read_activity(spark, source, "loaded_at"), build_days, min_gap_days=min_gap_days
    )
