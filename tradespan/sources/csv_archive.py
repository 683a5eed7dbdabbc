"""Rebuild files from the archived lines of the CSV feed so that file-based jobs can reprocess them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from tradespan.operators.skew import Lookup, lookup_join, get_shuffle_partitions
from tradespan.sources.csv_feed import HEADER, is_header

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def bundle_files(lines: DataFrame, folder: str) -> None:
    """Write the lines to a new ``folder`` as one CSV file per task.

    This requires no shuffle and avoids the small files problem for readers.
    """
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    text = concat(
        when(is_first_row, f"{HEADER}\n").otherwise(""),
        _replace_line_breaks("raw_line"),
    )
    lines.filter(~is_header()).select(text).write.option("maxRecordsPerFile", 0).text(
        folder
    )


def with_source_location(rejected: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the archived ``lines`` that match those ``rejected`` from bundled files, each with its ``reason``.

    All bundled files share a header, so validation depends only on a line's text and its hash can be the join key.
    """

    def with_hash(df: DataFrame) -> DataFrame:
        hashes = (
            xxhash64(lit(salt), _replace_line_breaks("raw_line")).alias(salt)
            for salt in ("high", "low")
        )
        return df.withColumn("hash", struct(*hashes))

    reasons = Lookup.of(with_hash(rejected).select("hash", "reason").distinct())
    return lookup_join(with_hash(lines.filter(~is_header())), reasons, ["hash"]).drop(
        "hash"
    )


def restore_files(lines: DataFrame, folder: str, lines_per_part: int = 250_000) -> None:
    """Append the archived files to ``folder``, preserving their names and line numbers.

    Each file becomes a ``file_name=<name>`` partition of parts that each start with the header, so that large files
    are written in parallel.
    """
    parts = lines.select(
        "file_name",
        lpad(floor(col("line_no") / lines_per_part).cast("string"), 10, "0").alias(
            "part"
        ),
        "line_no",
        _replace_line_breaks("raw_line").alias("raw_line"),
    )
    headers = (
        parts.select("file_name", "part").distinct().withColumn("raw_line", lit(HEADER))
    )
    sorted_lines = (
        parts.filter(~is_header())
        .unionByName(headers, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(lines.sparkSession), "file_name", "part")
        .withColumn("file_name", _safe_file_name("file_name"))
        .sortWithinPartitions("file_name", "part", asc_nulls_first("line_no"))
    )
    writer = sorted_lines.drop("line_no").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("file_name", "part").mode("append").text(folder)


def _replace_line_breaks(column: str) -> Column:
    """Replace embedded line breaks with U+FFFD, keeping each record on one line without making invalid ones valid."""
    replacement = lit("\N{REPLACEMENT CHARACTER}")
    return replace(replace(column, lit("\r"), replacement), lit("\n"), replacement)


def _safe_file_name(name: str) -> Column:
    """Return the file name if it is portable and Spark would not skip it, otherwise its SHA-256 digest."""
    is_safe = col(name).rlike(r"\A[\w.-]{1,200}\z") & ~col(name).endswith("._COPYING_")
    return when(is_safe, col(name)).otherwise(sha2(name, 256))
