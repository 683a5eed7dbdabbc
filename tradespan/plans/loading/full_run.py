"""End-to-end pipeline that builds and stores the dimension and its reports from activity files or a table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, lit

from tradespan import operators as ops
from tradespan.functions.dates import DateRange
from tradespan.functions.parsing import ISO_DATE
from tradespan.plans.dimension.core import (
    count_open_shops,
    count_shops_that_closed,
    first_periods,
)
from tradespan.rules import MIN_GAP_DAYS, REPORT_RANGE
from tradespan.sources import csv_archive, csv_feed
from tradespan.sources.csv_feed import STANDARD_LAYOUT, CsvLayout
from tradespan.sources.inputs import as_activity, read_raw_table, read_table
from tradespan.sources.stored import store, store_all
from tradespan.workspace import Scratch, new_folder


class RunOutputs(NamedTuple):
    """Output tables of a full run. Each is stored under its field name in the output directory."""

    dimension: DataFrame
    preview: DataFrame
    shops_that_closed: DataFrame
    open_shops: DataFrame

    def summary(self) -> DataFrame:
        """Return the dimension's row count and the closed and open shop counts as (``item``, ``n``) rows."""
        row_count = self.dimension.agg(
            lit("dimension_rows").alias("item"), count("*").alias("n")
        )
        closed_counts = self.shops_that_closed.unpivot([], None, "item", "n")
        open_counts = self.open_shops.select(
            concat(lit("open_"), "q_start"), "num_shops_open"
        )
        return row_count.union(closed_counts).union(open_counts)


def run(
    spark: SparkSession,
    files: str,
    output: str,
    *,
    headers: Sequence[str] = STANDARD_LAYOUT.headers,
    date_patterns: Sequence[str] = STANDARD_LAYOUT.date_patterns,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> RunOutputs:
    """Build the dimension once from CSV files, and store it with its preview and the closed and open shop counts.

    ``headers`` names the shop, date and count columns in the files. Invalid lines are written to the
    ``rejected_lines`` table. Every table is fully overwritten, so an interrupted run is safe to rerun.
    """
    ops.check_threshold(min_gap_days)
    with Scratch(spark):
        parsed = csv_feed.ParsedCsvFiles(
            csv_feed.read_files(spark, files), CsvLayout(headers, date_patterns)
        )
        dimension = _store_dimension(
            parsed.activity(), parsed.rejected(), output, min_gap_days
        )
    return _build_run_outputs(dimension, output, days)


def run_on_table(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    table: str = "shop_activity",
    shop_column: str = "shop_id",
    date_column: str = "trans_date",
    date_patterns: Sequence[str] = (ISO_DATE,),
    lenient: bool = False,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> RunOutputs:
    """Build the dimension once from any activity table, and store it with its preview and shop counts.

    IDs and dates may be strings, and dates may also be timestamps. A malformed value fails the run unless ``lenient``
    is set, in which case the row is skipped.
    """
    activity = as_activity(
        read_raw_table(spark, source, table),
        shop_column,
        date_column,
        date_patterns,
        lenient,
    )
    return _build_run_outputs(
        store(
            ops.status_history(activity, min_gap_days=min_gap_days),
            f"{output}/dimension",
        ),
        output,
        days,
    )


def shop_dimension_from_csv(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Build and store the dimension from the files of the archived CSV feed.

    Invalid lines are written to the ``rejected_lines`` table with their original file names and line numbers.
    """
    ops.check_threshold(min_gap_days)
    lines = read_table(spark, source, "activity_csv_lines")
    with Scratch(spark) as scratch:
        staging_dir = scratch.new_folder("feed")
        csv_archive.bundle_files(lines, staging_dir)
        parsed = csv_feed.ParsedCsvFiles(csv_feed.read_files(spark, staging_dir))
        rejected = csv_archive.with_source_location(parsed.rejected(), lines)
        return _store_dimension(
            parsed.activity(),
            rejected,
            output or new_folder(spark, "run"),
            min_gap_days,
        )


def shop_status_full_run(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Run the full pipeline on the archived CSV feed, and return a summary of the dimension and shop counts."""
    output = output or new_folder(spark, "run")
    dimension = shop_dimension_from_csv(
        spark, source, output=output, min_gap_days=min_gap_days
    )
    return _build_run_outputs(dimension, output, days).summary()


def _store_dimension(
    activity: DataFrame, rejected: DataFrame, output: str, min_gap_days: int
) -> DataFrame:
    history = ops.status_history(activity, min_gap_days=min_gap_days)
    return store_all(output, rejected_lines=rejected, dimension=history)["dimension"]


def _build_run_outputs(
    dimension: DataFrame, output: str, days: DateRange
) -> RunOutputs:
    preview, closed_counts, open_counts = store_all(
        output,
        preview=first_periods(dimension),
        shops_that_closed=count_shops_that_closed(dimension),
        open_shops=count_open_shops(dimension, days),
    ).values()
    return RunOutputs(
        dimension,
        preview.orderBy("row_no"),
        closed_counts,
        open_counts.orderBy("q_start"),
    )
