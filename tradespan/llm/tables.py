"""Corpus table readers and the train/holdout split for labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

HOLDOUT_MODULUS = 5


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's label is held out for evaluation. The split is stable, depending only on ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def read_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the hand-labelled documents in the training split."""
    labels = read_corpus_table(spark, source, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))
