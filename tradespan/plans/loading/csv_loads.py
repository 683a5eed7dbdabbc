"""Load the CSV feed into a typed activity table in lenient or strict mode, and quarantine invalid lines.

The loaders take parsed lines, so they support both files and the line archive. Files are identified by name. Each input
file replaces the rows previously stored for it, so loads are idempotent, and an extended or corrected file is loaded
like a new one. Rows from files that are not in the input are left unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from tradespan import operators as ops
from tradespan.sources.csv_feed import (
    is_header,
    parse_archive,
    rejected_lines,
    select_valid_rows,
)
from tradespan.sources.inputs import read_table
from tradespan.sources.stored import StoredTable, partition_by_hash
from tradespan.workspace import Scratch, new_folder

_FILE_KEY = ["file_name"]


def load_leniently(parsed: DataFrame, output: str) -> DataFrame:
    """Sync the input files' valid lines to the ``activity`` table in ``output`` and return the table."""
    return _sync_file_rows(select_valid_rows(parsed), parsed, f"{output}/activity")


def quarantine(parsed: DataFrame, output: str) -> DataFrame:
    """Sync the input files' invalid lines to the ``rejected_lines`` table in ``output`` and return the table."""
    return _sync_file_rows(rejected_lines(parsed), parsed, f"{output}/rejected_lines")


def load_strictly(parsed: DataFrame, output: str) -> DataFrame:
    """Load fully valid files into the ``activity`` table in ``output``, and delete any stored rows of rejected files.

    Per-file validation results are upserted into the ``verdicts`` table before loading, so a changed file gets a new
    result. They are returned with ``n_loaded``, the file's row count in the activity table.
    """
    is_invalid = col("reason").isNotNull()
    file_stats = parsed.groupBy(*_FILE_KEY).agg(
        count_if(~is_header()).alias("n_lines"),
        count_if(is_invalid).alias("n_invalid"),
        F.min(when(is_invalid, col("line_no"))).alias("first_invalid_line_no"),
    )
    validation_table = StoredTable(parsed.sparkSession, f"{output}/verdicts")
    validation_table.upsert(
        file_stats.withColumn("accepted", col("n_invalid") == 0), _FILE_KEY
    )
    validation_results = validation_table.read()
    with Scratch(parsed.sparkSession):
        accepted_files = ops.Lookup.of(
            validation_results.filter("accepted").select(_FILE_KEY)
        )
        accepted_rows = ops.lookup_join(
            select_valid_rows(parsed), accepted_files, _FILE_KEY, "left_semi"
        )
        activity = _sync_file_rows(accepted_rows, parsed, f"{output}/activity")
    loaded_counts = activity.groupBy(*_FILE_KEY).agg(count("*").alias("n_loaded"))
    return validation_results.join(loaded_counts, _FILE_KEY, "left").fillna(
        {"n_loaded": 0}
    )


def activity_csv_load(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load valid CSV lines into a typed table. Malformed counts become null; lines with other errors are skipped."""
    return load_leniently(
        read_feed(spark, source), output or new_folder(spark, "load")
    ).drop("file_name", "line_no")


def activity_csv_quarantine(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV lines with their source location and rejection reason, so the sender can fix them."""
    return quarantine(
        read_feed(spark, source), output or new_folder(spark, "quarantine")
    )


def activity_csv_strict_load(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load only the CSV files in which every line is valid, and return the validation result for each file."""
    return load_strictly(
        read_feed(spark, source), output or new_folder(spark, "strict-load")
    )


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse the lines of the archived CSV feed."""
    return parse_archive(read_table(spark, source, "activity_csv_lines"))


def _sync_file_rows(rows: DataFrame, input_lines: DataFrame, path: str) -> DataFrame:
    """Replace the table's rows for the files in ``input_lines`` with ``rows``.

    New files are appended. An existing file's partition is rewritten only if its stored and incoming rows differ.
    """
    spark = rows.sparkSession
    table = StoredTable(spark, path, partition_by_hash(spark, "file_name"))
    if not table.exists:
        table.replace(rows)
        return table.read()
    with Scratch(spark):
        fingerprints = (
            input_lines.select(_FILE_KEY)
            .distinct()
            .join(_compute_file_fingerprints(rows, "wanted"), _FILE_KEY, "left")
            .join(_compute_file_fingerprints(table.read(), "stored"), _FILE_KEY, "left")
        )
        changed_files = ops.Lookup.of(
            fingerprints.filter("wanted IS DISTINCT FROM stored")
        )
        new_rows = ops.lookup_join(rows, changed_files, _FILE_KEY, "left_semi")
        if not changed_files.is_empty():
            table.merge(
                changed_files.rows.filter(isnotnull("stored")),
                _FILE_KEY,
                lambda _stored, _files: new_rows,
            )
    return table.read()


def _compute_file_fingerprints(df: DataFrame, name: str) -> DataFrame:
    """Compute each file's row count and sum of row hashes. Hashes are summed as decimals to avoid overflow."""
    hash_sum = F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))
    return df.groupBy(*_FILE_KEY).agg(
        struct(count("*").alias("n_rows"), hash_sum.alias("hashes")).alias(name)
    )
