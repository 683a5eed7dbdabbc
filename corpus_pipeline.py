"""Corpus preprocessing pipeline: filter by toxicity and quality, remove near-duplicates, rebalance, and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last return
a subset of rows with the schema unchanged. Null and empty texts pass the toxicity filter and are dropped by the
quality filter. Deduplication collapses rows with the same id into one. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from tradespan.llm.dedup.chosen_path import drop_near_duplicates
from tradespan.llm.filters.quality import fit_quality, score_quality
from tradespan.llm.filters.toxicity import fit_toxicity, score_toxicity
from tradespan.llm.mixing import balance_corpus
from tradespan.llm.tables import read_corpus_table, read_training_labels
from tradespan.llm.tokens.byte_bpe import BytePairCodec, encode_and_decode
from tradespan.workspace import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and manual labels, then drop documents predicted to be toxic."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _filter_docs(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the documents, then drop those classified as low quality."""
    model = fit_quality(docs)
    return _filter_docs(docs, lambda df: score_quality(df, model).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity of at least 80%)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to half its word count, rebalancing across sources, languages and topics."""
    return _filter_docs(docs, lambda df: balance_corpus(df).filter("kept"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and a flag for whether they decode back to the original text."""
    round_trip_ok = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encode_and_decode(docs, BytePairCodec.from_file()).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        round_trip_ok.alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_junk),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.replace_all(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


def _filter_docs(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the original rows that pass ``filter_fn``, ignoring any columns it adds or overwrites."""
    return filter_fn(
        docs.select("doc_id", "text", "lang", "source", struct("*").alias("original"))
    ).select("original.*")
