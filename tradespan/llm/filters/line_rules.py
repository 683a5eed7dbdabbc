"""Rule-based quality filters: per-document text metrics and per-host boilerplate line removal.

Each input row produces one output row, and null text is treated as having no words or lines. Other columns pass
through, but output columns overwrite any input columns with the same name.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    greatest,
    isnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tradespan.llm.support.arrays import offsets_to_row_indices, to_struct
from tradespan.llm.support.pieces import Pieces, count_repeated_words, split_words
from tradespan.llm.support.tasks import text_or_empty, with_text_fields
from tradespan.operators.skew import Lookup, lookup_join
from tradespan.workspace import Scratch, materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents with too little text left after removal.

    A line is removed if it appears in more than ``max_documents`` of a host's documents, regardless of host size. If
    ``max_share`` is set, the line must also appear in more than that fraction of them. A document with removed lines
    is flagged as ``depleted`` if it retains less than ``min_kept_chars`` or ``min_kept_share`` of the characters in
    its normalised lines.
    """

    max_documents: int = 5
    max_share: float = 0.0
    min_kept_chars: int = 40
    min_kept_share: float = 0.25


def with_text_metrics(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` computed over the full ``text``, and ``base_failed`` for short or repetitive texts.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in repeated 5-grams.
    """
    metrics_df = with_text_fields(
        docs, _compute_metrics, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    host: str = "source",
) -> DataFrame:
    """Remove per-host boilerplate lines, adding ``clean_text``, ``n_removed_lines`` and ``depleted``.

    Line matching ignores case, spacing and numeric values. Blank lines are preserved. Documents are counted by distinct
    ``doc_id``, so duplicate rows count once. Null hosts and ids are treated as regular values. Only line hashes are
    shuffled; full texts are shuffled only if ``clean_text`` or ``text`` is read from the result.
    """
    # A struct makes the join key null-safe. The content hash distinguishes different rows with the same id.
    row_key = struct("doc_id", xxhash64(host, "text").alias("content"))
    with Scratch(docs.sparkSession) as scratch:
        lines = materialize(
            _hashed_lines(
                docs.select(row_key.alias("row"), struct(host).alias("host"), "text")
            )
        )
        boilerplate = lookup_join(
            lines,
            Lookup.of(_frequent_lines(lines, limits)),
            ["host", "line"],
            "left_semi",
        )
        removals = boilerplate.groupBy("row", "all_chars").agg(
            collect_set(struct("position", "chars")).alias("gone")
        )
        remaining_chars = col("all_chars") - _array_sum(col("gone.chars"))
        is_depleted = remaining_chars < greatest(
            lit(limits.min_kept_chars), limits.min_kept_share * col("all_chars")
        )
        removals = scratch.keep(
            removals.select(
                "row", col("gone.position").alias("gone"), is_depleted.alias("depleted")
            )
        )

    key_col, removed_col, depleted_col = (
        f"{name}_{uuid.uuid4().hex}" for name in removals.columns
    )
    output_columns = {
        "clean_text": when(isnull(removed_col), col("text")).otherwise(
            _drop_lines(col("text"), col(removed_col))
        ),
        "n_removed_lines": coalesce(array_size(removed_col), lit(0)).cast("bigint"),
        "depleted": coalesce(depleted_col, lit(False)),
    }
    joined = docs.withColumn(key_col, row_key).join(
        removals.toDF(key_col, removed_col, depleted_col), key_col, "left"
    )
    return joined.withColumns(output_columns).drop(key_col, removed_col, depleted_col)


def _drop_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    line_lists = pc.split_pattern(texts, "\n")
    lines = Pieces.of(line_lists.values, line_lists.offsets.to_numpy())
    has_word = np.asarray(pc.match_substring_regex(lines.distinct, r"[^ \t-\r]"))
    distinct_lines = np.unique(
        (offsets_to_row_indices(lines.offsets) << 32 | lines.ids)[has_word[lines.ids]]
    )
    return to_struct(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.distinct)),
        n_symbols=words.total(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
        ),
        n_dup_lines=lines.total(has_word)
        - np.bincount(distinct_lines >> 32, None, len(texts)),
        n_repeat_words=count_repeated_words(words, _WINDOW_WORDS),
    )


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """Explode to one row per non-blank line, with its hash, ``position``, ``chars`` and the text's ``all_chars``."""
    normalised = regexp_replace(lower(text_or_empty()), "[0-9]+", "0")
    normalised = regexp_replace(normalised, r"[ \t\x0B-\r]{2,}|[\t\x0B-\r]", " ")
    hashed = transform(
        split(normalised, "\n"),
        lambda line: struct(
            xxhash64(trim(line)).alias("line"), length(trim(line)).alias("chars")
        ),
    )
    texts = docs.select("row", "host", hashed.alias("lines")).withColumn(
        "all_chars", _array_sum(col("lines.chars"))
    )
    lines = texts.select(
        "row",
        "host",
        "all_chars",
        posexplode_outer("lines").alias("position", "hashed"),
    )
    return lines.select("row", "host", "all_chars", "position", "hashed.*").filter(
        "chars > 0"
    )


def _frequent_lines(lines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """Return boilerplate (``host``, ``line``) pairs. Distinct counts aggregate per document first to avoid hot keys."""
    n_documents = count_distinct(struct("row.doc_id"))
    frequent = (
        lines.groupBy("host", "line")
        .agg(n_documents.alias("n"))
        .filter(col("n") > limits.max_documents)
    )
    if not limits.max_share:
        return frequent.select("host", "line")
    host_sizes = Lookup.of(lines.groupBy("host").agg(n_documents.alias("size")))
    exceeds_max_share = col("n") > limits.max_share * col("size")
    return lookup_join(frequent, host_sizes, ["host"], where=exceeds_max_share).select(
        "host", "line"
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
