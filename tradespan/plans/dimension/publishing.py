"""Publish the dimension and its facts to downstream systems, as warehouse tables or CSV files.

Consumers do not need this library. Each table is a folder of plain Parquet files exposed through a view in the
session's catalog, with the location in the view's comment. The latest CSV export is always at the same path.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, concat_ws, datediff, lead, row_number

from tradespan import operators as ops
from tradespan.plans.dimension.core import (
    DIMENSION_ORDER,
    shop_dimension_from_table,
    shop_history,
)
from tradespan.rules import END_OF_TIME, MIN_GAP_DAYS, PERIOD_COLUMNS
from tradespan.sources.files import Folder
from tradespan.sources.inputs import read_table
from tradespan.sources.stored import StoredTable
from tradespan.workspace import Scratch, new_folder, new_warehouse_path

PERIODS_VIEW = "shop_periods"
FACTS_VIEW = "shop_activity_facts"
CURRENT_EXPORT = "current"

_CSV_OPTIONS = {
    "format": "csv",
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "false",
}
_MAX_ERROR_EXAMPLES = 5

_log = logging.getLogger(__name__)


class InvalidDimensionError(ValueError):
    """Raised when a shop's periods are not contiguous or do not end in exactly one current period."""


def check_dimension(dimension: DataFrame) -> None:
    """Raise ``InvalidDimensionError`` unless each shop's periods are contiguous and only the last one is current."""
    next_start = lead("valid_from").over(
        Window.partitionBy("shop_id").orderBy("valid_from")
    )
    has_valid_end = coalesce(
        datediff(next_start, "valid_to") == 1, col("valid_to") == END_OF_TIME
    )
    complete = (
        col("shop_id").isNotNull()
        & col("status").isNotNull()
        & (col("valid_from") <= col("valid_to"))
    )
    invalid_periods = dimension.withColumn("is_sound", complete & has_valid_end).filter(
        "is_sound IS NOT TRUE"
    )
    if examples := invalid_periods.select(_period_key()).take(_MAX_ERROR_EXAMPLES):
        raise InvalidDimensionError(
            f"see the periods {', '.join(key for (key,) in examples)}"
        )


def publish_table(
    df: DataFrame,
    path: str | None,
    view: str,
    validator: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace the table at ``path`` with ``df``, point the catalog's ``view`` at the new files, and read them back.

    Without a path, the files are written to the session's warehouse. If the write fails or ``validator`` rejects the
    written files, readers continue to see the previous version.
    """
    spark = df.sparkSession
    table = StoredTable(spark, path or new_warehouse_path(spark, view), check=validator)
    table.replace(df)
    (folder,) = table.folders()
    comment = "Parquet files in " + folder.replace("\\", "\\\\").replace("'", "\\'")
    files = f"parquet.`{folder.replace('`', '``')}`"
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER(:view) COMMENT '{comment}' AS SELECT * FROM {files}",
        {"view": view},
    )
    _log.info("published %s, stored in %s", view, folder)
    return table.read()


def publish_dimension(
    dimension: DataFrame, path: str | None = None, view: str = PERIODS_VIEW
) -> DataFrame:
    """Publish a dimension with ``publish_table``, validating it with ``check_dimension``.

    Adds a ``version_no``, an ``is_current`` flag and a ``period_key`` that is stable across builds.
    """
    versioned = dimension.select(
        "shop_id",
        *PERIOD_COLUMNS,
        row_number()
        .over(Window.partitionBy("shop_id").orderBy("valid_from"))
        .alias("version_no"),
        (col("valid_to") == END_OF_TIME).alias("is_current"),
        _period_key().alias("period_key"),
    )
    return publish_table(versioned, path, view, check_dimension)


def export_csv(dimension: DataFrame, path: str) -> str:
    """Write ``dimension`` as CSV to the ``current`` folder under ``path``, and return that folder's path.

    Every file has a header. Read in file name order, the periods are sorted by shop and start date. The previous export
    stays in place until the new files are fully written, and is then archived under ``earlier``.
    """
    exports = Folder(dimension.sparkSession, path)
    writer = (
        dimension.select("shop_id", *PERIOD_COLUMNS).orderBy(*DIMENSION_ORDER).write
    )
    staged = exports.stage(lambda folder: writer.save(folder, **_CSV_OPTIONS))
    if exports.exists(CURRENT_EXPORT):
        versions = [int(name) for name in exports.list("earlier") if name.isdigit()]
        exports.rename(CURRENT_EXPORT, f"earlier/{max(versions, default=0) + 1:08d}")
    exports.rename(staged, CURRENT_EXPORT)
    _log.info("exported the dimension to %s/%s", exports.path, CURRENT_EXPORT)
    return f"{exports.path}/{CURRENT_EXPORT}"


def import_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dimension exported as CSV by this or another tool. A mismatched header or malformed row is an error."""
    schema = "shop_id bigint, status string, valid_from date, valid_to date"
    return spark.read.load(path, schema=schema, mode="FAILFAST", **_CSV_OPTIONS)


def dimension_table_publish(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    view: str = PERIODS_VIEW,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Validate and atomically publish the dimension, with row keys, version numbers and a current flag."""
    return publish_dimension(shop_history(spark, source, min_gap_days), output, view)


def activity_fact_publish(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    view: str = FACTS_VIEW,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Publish the activity log as a fact table, keeping all columns and adding each upload's gap and open period."""
    activity = read_table(spark, source, "shop_activity", keep_others=True)
    with Scratch(spark):
        facts = ops.activity_facts(
            activity, order=["loaded_at", "n_trans"], min_gap_days=min_gap_days
        )
        return publish_table(facts, output, view)


def dimension_csv_export(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Export the dimension as sorted CSV files with ISO dates, and read them back with all columns as strings."""
    dimension = shop_dimension_from_table(spark, source, min_gap_days=min_gap_days)
    folder = export_csv(dimension, output or new_folder(spark, "export"))
    string_schema = ", ".join(f"{name} string" for name in ("shop_id", *PERIOD_COLUMNS))
    return spark.read.load(folder, schema=string_schema, **_CSV_OPTIONS)


def _period_key() -> Column:
    return concat_ws("/", "shop_id", "valid_from")
