"""Parse the CSV feed, from either the raw activity files sent by the offices or their archived lines.

Files are read as text and split on commas. Spark's CSV reader would silently drop blank lines, miss delimiters after
an unmatched quote and lose the line numbers that senders need to fix their files.

Both sources yield *parsed lines*: the source location (``file_name``, ``line_no`` and, for the archive,
``line_id``), the typed ``FIELDS`` and, for rejected lines, the ``raw_line`` and ``reason``. The first line of a file
is always treated as its header; a header on any later line is invalid.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
)

from tradespan.functions.parsing import ISO_DATE, parse_count, parse_date, parse_id
from tradespan.operators.skew import Lookup, lookup_join
from tradespan.sources.inputs import batch_limit_options
from tradespan.workspace import Scratch, materialize

# The fields of an activity file, in default order. An unparseable count becomes null, and the line still loads.
FIELDS = ("shop_id", "trans_date", "n_trans")
HEADER = "SHOP_ID,DATE,N_TRANS"

_HEADER_LINE_NO = 1
_PADDING_CHARS = ' "'
_TEXT_SCHEMA = "value string"
_SPLIT_KEY = ("path", "split_start")


class CsvLayout(NamedTuple):
    """A sender's ``headers`` for the shop, date and count columns, and its date formats."""

    headers: Sequence[str] = tuple(HEADER.split(","))
    date_patterns: Sequence[str] = (ISO_DATE,)


STANDARD_LAYOUT = CsvLayout()


def is_header() -> Column:
    """Return a predicate that matches the first line of each file."""
    return col("line_no") == _HEADER_LINE_NO


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the source location and typed fields of the valid data lines."""
    return parsed.filter(col("reason").isNull() & ~is_header()).drop(
        "raw_line", "reason"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the source location, raw text and rejection reason of the invalid lines."""
    return parsed.filter(col("reason").isNotNull()).drop(*FIELDS)


def parse_archive(lines: DataFrame, layout: CsvLayout = STANDARD_LAYOUT) -> DataFrame:
    """Parse numbered lines (``line_no``, ``raw_line``) whose fields are in the default order."""
    return _clear_header_errors(
        _parse_lines(lines.withColumn("places", _default_field_positions()), layout)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder recursively, as text for ``ParsedCsvFiles`` or ``parsed_files``."""
    return _with_file_metadata(
        spark.read.schema(_TEXT_SCHEMA).text(path, recursiveFileLookup=True)
    )


def stream_files(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the files arriving under ``folder`` as text, with the same schema as ``read_files``."""
    reader = spark.readStream.schema(_TEXT_SCHEMA).options(
        **batch_limit_options(max_files)
    )
    return _with_file_metadata(reader.text(folder, recursiveFileLookup=True))


class ParsedCsvFiles:
    """CSV ``text`` parsed in one pass into a narrow table that retains raw text only for invalid lines.

    A header containing the shop and date columns defines its file's field order and count; trailing empty names are
    ignored. The initial pass assumes the default order, and only files whose header differs are reparsed.

    Large files are read in parallel as input splits. Line numbers are computed on demand, from a line's position in
    its split plus the line counts of the file's preceding splits.
    """

    def __init__(self, text: DataFrame, layout: CsvLayout = STANDARD_LAYOUT) -> None:
        self._typed = _typed(
            _with_position(text).withColumn("places", _default_field_positions()),
            layout,
        )
        self._splits = Lookup.of(_splits(self._typed))
        field_positions = _parse_field_positions(col("header"), layout)
        needs_reparse = field_positions != _default_field_positions()
        header_counts = (
            count_if(needs_reparse),
            count("header_position") - count("header"),
        )
        n_to_reparse, n_valid_headers = self._splits.rows.agg(*header_counts).first()
        self._has_valid_headers = n_valid_headers > 0
        if n_to_reparse:
            to_reparse = Lookup.of(
                self._splits.rows.filter(needs_reparse).select(
                    "path", field_positions.alias("places")
                )
            )
            reparsed = _typed(
                lookup_join(_with_position(text), to_reparse, ["path"]), layout
            )
            self._typed = lookup_join(
                self._typed, to_reparse, ["path"], "left_anti"
            ).unionByName(reparsed)
            self._splits = Lookup.of(_splits(self._typed))

    def lines(self) -> DataFrame:
        """Return all parsed lines."""
        return self._numbered(self._typed)

    def rejected(self) -> DataFrame:
        """Return the invalid lines; see ``rejected_lines``."""
        return rejected_lines(
            self._numbered(self._typed.filter(col("reason").isNotNull()))
        )

    def activity(self) -> DataFrame:
        """Return ``file_name`` and the typed fields of valid lines. Requires a join only if a header parses as data."""
        if self._has_valid_headers:
            return select_valid_rows(self.lines()).drop("line_no")
        return self._typed.filter(col("reason").isNull()).select(
            _file_name("path").alias("file_name"), *FIELDS
        )

    def _numbered(self, parsed: DataFrame) -> DataFrame:
        position = col("position")
        line_no = when(position == col("header_position"), _HEADER_LINE_NO).otherwise(
            position + col("shift")
        )
        joined = lookup_join(parsed, self._splits, _SPLIT_KEY)
        return _clear_header_errors(
            joined.select(
                "file_name", line_no.alias("line_no"), "raw_line", *FIELDS, "reason"
            )
        )


@contextmanager
def parsed_files(
    text: DataFrame, layout: CsvLayout = STANDARD_LAYOUT
) -> Iterator[DataFrame]:
    """Yield the parsed lines of ``text``, for use only inside the ``with`` block."""
    with Scratch(text.sparkSession):
        yield ParsedCsvFiles(text, layout).lines()


def _parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add the typed fields and rejection ``reason``. The ``places`` struct holds ``n_fields`` and the field indexes."""
    passthrough_columns = [name for name in lines.columns if name != "places"]
    field_positions = col("places")
    tokenized = lines.withColumn(
        "pieces", split("raw_line", ",", field_positions["n_fields"] + 1)
    ).withColumns(
        {name: _strip_padding(get("pieces", field_positions[name])) for name in FIELDS}
    )
    values = struct(
        (size("pieces") != field_positions["n_fields"]).alias("is_ragged"),
        parse_id(col("shop_id")).alias("shop_id"),
        parse_date(col("trans_date"), layout.date_patterns).alias("trans_date"),
        parse_count(col("n_trans")).alias("n_trans"),
    )
    reason = when(col("is_ragged"), "field_count").when(isnull("shop_id"), "shop_id")
    # The generator blocks predicate pushdown; with a plain projection, each filter would repeat the parsing.
    parsed = tokenized.select(*passthrough_columns, inline(array(values)))
    return parsed.withColumn("reason", reason.when(isnull("trans_date"), "date")).drop(
        "is_ragged"
    )


def _typed(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    parsed = _parse_lines(lines, layout)
    return materialize(
        parsed.withColumn("raw_line", when(col("reason").isNotNull(), col("raw_line")))
    )


def _clear_header_errors(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", when(~is_header(), col("reason")))


def _strip_padding(text: Column) -> Column:
    return btrim(text, lit(_PADDING_CHARS))


def _splits(parsed: DataFrame) -> DataFrame:
    """Return each split's file, header position and text if any, and position-to-line-number offset (``shift``)."""
    has_header = col("split_start") == 0
    splits = parsed.groupBy(*_SPLIT_KEY).agg(
        _file_name("path").alias("file_name"),
        when(has_header, F.min("position")).alias("header_position"),
        F.max("position").alias("last_position"),
        (count("*") - has_header.cast("int")).alias("n_lines"),
    )
    first_invalid = parsed.filter(has_header & col("reason").isNotNull()).groupBy(
        *_SPLIT_KEY
    )
    first_invalid = first_invalid.agg(
        F.min(struct("position", "raw_line")).alias("first")
    )
    file_window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEY)
    return splits.join(first_invalid, list(_SPLIT_KEY), "left").select(
        *_SPLIT_KEY,
        "file_name",
        "header_position",
        when(
            col("first.position") == col("header_position"), col("first.raw_line")
        ).alias("header"),
        (
            _HEADER_LINE_NO + F.sum("n_lines").over(file_window) - col("last_position")
        ).alias("shift"),
    )


def _default_field_positions() -> Column:
    indexes = (lit(index).alias(name) for index, name in enumerate(FIELDS))
    return struct(lit(len(FIELDS)).alias("n_fields"), *indexes)


def _parse_field_positions(header: Column, layout: CsvLayout) -> Column:
    """Parse a header into a ``places`` struct, or null if the shop or date column is missing."""
    names = transform(
        split(lower(rtrim(header, lit(_PADDING_CHARS + ","))), ","), _strip_padding
    )
    indexes = [
        (array_position(names, name.lower()) - 1).cast("int").alias(field)
        for field, name in zip(FIELDS, layout.headers, strict=True)
    ]
    return when(
        least(*indexes[:2]) >= 0, struct(array_size(names).alias("n_fields"), *indexes)
    )


def _with_position(text: DataFrame) -> DataFrame:
    return text.withColumn("position", monotonically_increasing_id())


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )


def _file_name(path: str) -> Column:
    """Return the file name for a file restored from the archive, otherwise the full path."""
    return coalesce(
        nullif(regexp_extract(path, "/file_name=([^/]+)/part=", 1), lit("")), col(path)
    )
