"""Build one dimension from multiple feeds whose shop and date columns differ in name and format."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from tradespan import operators as ops
from tradespan.functions.parsing import ISO_DATE
from tradespan.functions.values import named
from tradespan.rules import MIN_GAP_DAYS, SHOP
from tradespan.sources import csv_feed
from tradespan.sources.csv_feed import STANDARD_LAYOUT, CsvLayout
from tradespan.sources.inputs import parse_activity_columns, read_raw_table, read_table
from tradespan.sources.stored import store
from tradespan.workspace import new_folder

# Date formats observed in the files sent by the offices.
OFFICE_DATE_PATTERNS = (
    ISO_DATE,
    "yyyy-M-d",
    "dd/MM/yyyy",
    "yyyyMMdd",
    "yyyy-MM-dd HH:mm:ss",
)

INCOMPLETE = "incomplete"


class UnreadableFeedError(ValueError):
    """Raised when a feed contains a line, ID or date that cannot be parsed."""


class Feed(NamedTuple):
    """A feed's parsed ``days`` (``shop_id``, ``trans_date``) and its ``unusable`` rows (``record``, ``reason``)."""

    days: DataFrame
    unusable: DataFrame

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        shop_column: str,
        date_column: str,
        date_patterns: Sequence[str] = (ISO_DATE,),
    ) -> "Feed":
        """Create a feed from a table with numeric or string IDs and a date column of date, timestamp or string type."""
        shop_id, trans_date, parse_error = parse_activity_columns(
            table, shop_column, date_column, date_patterns
        )
        reason = coalesce(parse_error, lit(INCOMPLETE))
        rejected = table.filter(shop_id.isNull() | trans_date.isNull()).select(
            _row_to_json(table), reason
        )
        return cls(table.select(shop_id, trans_date), rejected.toDF("record", "reason"))

    @classmethod
    def from_files(
        cls, spark: SparkSession, path: str, layout: CsvLayout = STANDARD_LAYOUT
    ) -> "Feed":
        """Create a feed from a CSV file or a directory of CSV files."""
        parsed = csv_feed.ParsedCsvFiles(csv_feed.read_files(spark, path), layout)
        return cls._from_lines(parsed.activity(), parsed.rejected())

    @classmethod
    def from_archive(
        cls, lines: DataFrame, layout: CsvLayout = STANDARD_LAYOUT
    ) -> "Feed":
        """Create a feed from archived CSV lines."""
        parsed = csv_feed.parse_archive(lines, layout)
        return cls._from_lines(
            csv_feed.select_valid_rows(parsed), csv_feed.rejected_lines(parsed)
        )

    @classmethod
    def _from_lines(cls, valid: DataFrame, rejected: DataFrame) -> "Feed":
        record = _row_to_json(rejected.drop("reason"))
        return cls(
            valid.select("shop_id", "trans_date"),
            rejected.select(record.alias("record"), "reason"),
        )


def consolidate_feeds(
    feeds: Mapping[str, Feed],
    output: str,
    *,
    lenient: bool = False,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Write the ``dimension`` table for the combined feeds, with each feed's day count per period in ``<feed>_days``.

    Rejected rows are written to ``unusable_rows``, tagged with their ``feed``. Rows with missing values are skipped.
    Malformed rows raise ``UnreadableFeedError`` before the dimension is written, unless ``lenient`` is set.
    """
    rejected_by_feed = (
        feed.unusable.select(lit(name).alias("feed"), "*")
        for name, feed in feeds.items()
    )
    rejected = store(
        reduce(DataFrame.union, rejected_by_feed), f"{output}/unusable_rows"
    )
    if not lenient and (
        bad_row := rejected.filter(col("reason") != INCOMPLETE).first()
    ):
        raise UnreadableFeedError(
            f"{bad_row.feed}: bad {bad_row.reason} in {bad_row.record}"
        )

    count_columns = [f"{name}_days" for name in feeds]
    # Aggregate each feed into day blocks separately. Overlapping blocks from different feeds merge into the same spell.
    blocks = (
        ops.day_blocks(feed.days, min_gap_days=min_gap_days).withColumns(
            {
                name: col("active_days") * int(name == feed_column)
                for name in count_columns
            }
        )
        for feed_column, feed in zip(count_columns, feeds.values())
    )
    spells = ops.merge_spans(
        reduce(DataFrame.unionByName, blocks), SHOP, min_gap_days, sums=count_columns
    )
    return store(
        ops.spell_periods(spells, sums=count_columns).drop("last_active"),
        f"{output}/dimension",
    )


def shop_feeds_consolidation(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Build the dimension from the activity log, till receipts and CSV feed, with per-feed day counts for each period."""
    office_layout = CsvLayout(date_patterns=OFFICE_DATE_PATTERNS)
    feeds = {
        "activity": Feed.from_table(
            read_raw_table(spark, source, "shop_activity"), "shop_id", "trans_date"
        ),
        "receipt": Feed.from_table(
            read_raw_table(spark, source, "till_receipts"), "shop_id", "sold_at"
        ),
        "csv": Feed.from_archive(
            read_table(spark, source, "activity_csv_lines"), office_layout
        ),
    }
    return consolidate_feeds(
        feeds,
        output or new_folder(spark, "consolidation"),
        lenient=True,
        min_gap_days=min_gap_days,
    )


def _row_to_json(df: DataFrame) -> Column:
    return to_json(struct(*map(named, df.columns)))
