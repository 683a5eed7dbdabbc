"""Jobs that run the operators over a whole corpus. Each takes a SparkSession and the input table directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from tradespan.llm.dedup.chosen_path import ChosenPathJoin, near_duplicates
from tradespan.llm.dedup.embeddings import embedding_duplicates
from tradespan.llm.filters.line_rules import (
    METRIC_COLUMNS,
    with_text_metrics,
    remove_frequent_lines,
)
from tradespan.llm.filters.quality import fit_quality, score_quality
from tradespan.llm.filters.toxicity import fit_toxicity, score_toxicity
from tradespan.llm.mixing import balance_corpus
from tradespan.llm.tables import is_held_out, read_corpus_table, read_training_labels
from tradespan.llm.tokens.byte_bpe import BytePairCodec, encode_and_decode
from tradespan.llm.tokens.chat import ChatEncoder, format_conversations
from tradespan.llm.tokens.chat_digests import conversation_digests
from tradespan.llm.tokens.text_encoder import TextEncoder
from tradespan.llm.tokens.token_files import read_token_files, write_token_files
from tradespan.llm.tokens.unigram_counts import UnigramModel, count_tokens
from tradespan.workspace import new_folder

END_OF_DOCUMENT_ID = 0


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity. Labels of ``held_out`` documents are excluded from training."""
    docs = read_corpus_table(spark, source, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, source, "toxic"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for text quality, using a model trained only on the corpus itself."""
    docs = read_corpus_table(spark, source, "documents")
    return score_quality(docs, fit_quality(docs)).select("doc_id", "score", "kept")


def quality_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute text metrics and mark documents ``kept`` unless too short, repetitive or mostly source boilerplate."""
    metrics_df = remove_frequent_lines(
        with_text_metrics(read_corpus_table(spark, source, "documents"))
    )
    passes_rules = ~col("base_failed") & ~col("depleted")
    return metrics_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "n_removed_lines"
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents with four-word shingle similarity of at least 80%, keeping the first in each cluster."""
    return near_duplicates(
        read_corpus_table(spark, source, "documents"), ChosenPathJoin(shingle_words=4)
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster each label's embeddings with cosine similarity of at least 0.98, keeping the first in each cluster."""
    return embedding_duplicates(read_corpus_table(spark, source, "embeddings"))


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's stratum, its sampling probability in the balanced mixture, and whether it was sampled."""
    mixture_df = balance_corpus(read_corpus_table(spark, source, "documents"))
    return mixture_df.select(
        "doc_id", "source", "lang", "topic", "n_words", "probability", "kept"
    )


def chat_examples(spark: SparkSession, source: str) -> DataFrame:
    """Format every conversation as text, token ids and a loss mask over the assistant's messages."""
    return format_conversations(
        read_corpus_table(spark, source, "conversations"), ChatEncoder()
    )


def audit_chat_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations for training and return checksums of their turns and the text their loss masks select."""
    encoder = ChatEncoder()
    return conversation_digests(format_conversations(turns, encoder), encoder)


def byte_bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, and return checksums of its token ids and decoded bytes."""
    round_trip_df = encode_and_decode(
        read_corpus_table(spark, source, "documents"), BytePairCodec.from_file()
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum.

    Files are written to ``output``, which defaults to a new directory in the shared workspace.
    """
    output_dir = output or new_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, source, "documents"),
        output_dir,
        TextEncoder(),
        END_OF_DOCUMENT_ID,
    )
    records = read_token_files(spark, output_dir, as_bytes=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the tokens in every document using a unigram model."""
    counts_df = count_tokens(
        read_corpus_table(spark, source, "documents"), UnigramModel.from_file()
    )
    return counts_df.select("doc_id", "n_tokens", "n_pre_tokens", "log_probability")


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        quality_scores,
        quality_rule_verdicts,
        near_duplicate_documents,
        near_duplicate_embeddings,
        source_mixture,
        chat_examples,
        byte_bpe_round_trip,
        token_file_index,
        token_counts,
    )
}
