"""Checksums of formatted conversations, for validating training data against the source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradespan.llm.tokens.chat import ChatEncoder, decode_examples
from tradespan.workspace import materialize

DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
)

_HASH_COLUMNS = ("turns_sha256", "loss_sha256")
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")


def conversation_digests(examples: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Decode the output of ``format_conversations`` and return one row of checksums and counts per conversation.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a newline. ``loss_sha256`` hashes all text
    selected by the loss mask. Partial SHA-256 digests cannot be merged, so the parts of a split conversation are hashed
    incrementally in order. Unsplit conversations are hashed without a shuffle.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    texts = (array_join(transcript, ""), col("learned_text"))
    n_loss_tokens = F.size(F.filter("loss_mask", lambda flag: flag))
    sizes = (
        F.size("turns"),
        length("learned_text"),
        length("formatted"),
        F.size("ids"),
        n_loss_tokens,
    )
    parts = materialize(
        decode_examples(examples, encoder).select(
            "conv_id",
            "is_whole",
            "block",
            "part",
            *(
                when(col("is_whole"), sha2(text, 256)).otherwise(text).alias(n)
                for n, text in zip(_HASH_COLUMNS, texts)
            ),
            *(
                size.cast("bigint").alias(name)
                for name, size in zip(_SUM_COLUMNS, sizes)
            ),
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            hashers, sums = {
                name: hashlib.sha256() for name in _HASH_COLUMNS
            }, dict.fromkeys(_SUM_COLUMNS, 0)
            for part in conv_parts:
                sums = {name: value + part[name] for name, value in sums.items()}
                for name, hasher in hashers.items():
                    hasher.update(part[name].encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | sums | digests], schema
            )

    sorted_parts = (
        parts.where("not is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
    )
    return (
        parts.where("is_whole")
        .select(*schema.names)
        .union(sorted_parts.mapInArrow(aggregate_parts, DIGEST_SCHEMA))
    )
