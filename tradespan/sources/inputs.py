"""Input table readers and schema validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    struct,
    timestamp_add,
    to_json,
    trim,
    unix_micros,
    when,
)

from tradespan.functions.dates import EPOCH, start_of_day
from tradespan.functions.parsing import ISO_DATE, parse_date, parse_id
from tradespan.functions.values import named

CATALOG_PREFIX = "catalog:"

# The columns that the jobs read from each table. Timestamps are in UTC.
SCHEMAS = {
    "shop_activity": "shop_id bigint, trans_date date, n_trans int, loaded_at timestamp_ntz",
    "activity_csv_lines": "line_id bigint, file_name string, line_no int, raw_line string",
    "activity_corrections": (
        "correction_id bigint, shop_id bigint, trans_date date, change_type string, n_trans int, "
        "issued_at timestamp_ntz"
    ),
    "till_receipts": "receipt_id bigint, shop_id bigint, channel string, sold_at timestamp_ntz, sent_at timestamp_ntz",
    "status_reports": "report_id bigint, shop_id bigint, effective_date date, status string, reported_at timestamp_ntz",
    "declared_periods": "period_id bigint, shop_id bigint, status string, valid_from date, valid_to date",
    "supply_deliveries": "delivery_id bigint, shop_id bigint, delivery_date date, n_crates int",
    "shops": "shop_id bigint, shop_format string, district_id bigint, franchisee_id bigint, predecessor_id bigint",
    "districts": "district_id bigint, region_name string, utc_offset_minutes int",
    "report_dates": "date_id bigint, report_date date",
    "lineitem": "l_suppkey bigint, l_shipdate timestamp_ntz",
    "orders": "o_custkey bigint, o_orderdate timestamp_ntz",
    "events": "user_id bigint, ts timestamp_ntz",
}

# Types that can be cast losslessly to each declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp_ntz": ("date",),
}


class SchemaError(ValueError):
    """Raised when an input column is missing or cannot be cast losslessly to its expected type."""


def read_raw_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table without validation. ``source`` is a folder containing ``<name>.parquet``, or ``catalog:<schema>``."""
    if str(source).startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_table(
    spark: SparkSession,
    source: str,
    name: str,
    *columns: str,
    keep_others: bool = False,
) -> DataFrame:
    """Read ``columns`` of an input table, or all its declared columns, and validate their types."""
    df = read_raw_table(spark, source, name)
    expected_types = dict(field.split() for field in SCHEMAS[name].split(","))
    selected = columns or expected_types
    extra_columns = [
        named(column)
        for column in df.columns
        if keep_others and column.lower() not in selected
    ]
    return df.select(
        *(
            _typed(df, column, expected_types[column]).alias(column)
            for column in selected
        ),
        *extra_columns,
    )


def read_activity(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read ``shop_id``, ``trans_date`` and any additional ``columns`` from the activity log."""
    return read_table(spark, source, "shop_activity", "shop_id", "trans_date", *columns)


def parse_activity_columns(
    df: DataFrame,
    shop_column: str,
    date_column: str,
    date_patterns: Sequence[str] = (ISO_DATE,),
) -> tuple[Column, Column, Column]:
    """Return expressions for ``shop_id``, ``trans_date`` and an error label for non-null values that fail to parse.

    The shop ID may be a whole number or a string of digits. The date may be a date, a string matching one of
    ``date_patterns``, or a timestamp, which is converted to its UTC date.
    """
    raw_id = named(shop_column)
    raw_date = named(date_column)
    id_type = _get_column_type(df, shop_column)
    date_type = _get_column_type(df, date_column)
    if id_type == "string":
        shop_id = parse_id(trim(raw_id))
    elif id_type.startswith("decimal"):
        shop_id = when(raw_id % 1 == 0, raw_id.try_cast("bigint"))
    else:
        shop_id = _typed(df, shop_column, "bigint")
    if date_type == "string":
        date = parse_date(trim(raw_date), date_patterns)
    else:
        date = _typed(
            df,
            date_column,
            "timestamp_ntz" if date_type.startswith("timestamp") else "date",
        ).cast("date")
    error = when(shop_id.isNull() & raw_id.isNotNull(), "shop_id").when(
        date.isNull() & raw_date.isNotNull(), "date"
    )
    can_fail = id_type.startswith(("string", "decimal")) or date_type == "string"
    return (
        shop_id.alias("shop_id"),
        date.alias("trans_date"),
        error if can_fail else lit(None).cast("string"),
    )


def as_activity(
    df: DataFrame,
    shop_column: str,
    date_column: str,
    date_patterns: Sequence[str] = (ISO_DATE,),
    lenient: bool = False,
) -> DataFrame:
    """Convert ``df`` to an activity log. Unparseable IDs or dates fail the job, or become null if ``lenient`` is set."""
    shop_id, date, error = parse_activity_columns(
        df, shop_column, date_column, date_patterns
    )
    if lenient:
        return df.select(shop_id, date)
    raw_json = to_json(struct(named(shop_column), named(date_column)))
    guard = when(
        error.isNotNull(),
        raise_error(concat(lit("unreadable "), error, lit(" in "), raw_json)),
    )
    return df.select(
        guard.otherwise(shop_id).alias("shop_id"),
        guard.otherwise(date).alias("trans_date"),
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``folder`` using the schema of table ``name``, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **batch_limit_options(max_files)
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def batch_limit_options(max_files: int | None) -> dict[str, int]:
    """Return reader options that limit each micro-batch to ``max_files``. Remaining files go into later batches."""
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}


def _get_column_type(df: DataFrame, column: str) -> str:
    types = {name.lower(): dtype for name, dtype in df.dtypes}
    if column.lower() not in types:
        raise SchemaError(f"there is no column {column} among {', '.join(df.columns)}")
    return types[column.lower()]


def _typed(df: DataFrame, column: str, expected_type: str) -> Column:
    actual_type = _get_column_type(df, column)
    if actual_type == expected_type or actual_type in _NARROWER_TYPES.get(
        expected_type, ()
    ):
        return named(column).cast(expected_type)
    if (actual_type, expected_type) == ("timestamp", "timestamp_ntz"):
        return timestamp_add(
            "MICROSECOND", unix_micros(named(column)), start_of_day(EPOCH)
        )
    raise SchemaError(f"{column} is {actual_type}, but must be {expected_type}")
