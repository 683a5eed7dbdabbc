"""Read and write token ids as compact, sorted shard files.

Token ids are replaced by their corpus-wide frequency rank, most frequent first, so most take one byte in the
``stream_vbyte`` variable-length encoding. A token folder contains two Parquet tables. Parquet is only a container
format here; it lets Spark commit the files safely on any storage system, even if executors are lost.

* ``ranks``: ``rank``, ``token_id`` and ``occurrences`` for every token id in the corpus. Ties go to the lower id.
* ``shards``: one record per document, sorted by ascending ``doc_id`` within and across files, with ``start`` (the total
  token count of all preceding documents), ``n_tokens``, and the ``control`` and ``data`` bytes.

Each input row produces one record, and extra columns are ignored. Null text is treated as empty and encodes to just the
end id. Null ``doc_id`` values sort first, and rows with the same ``doc_id`` are ordered by their ``data`` bytes. Empty
input produces empty files.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    percentile_approx,
    row_number,
)

from tradespan.llm.support.arrays import (
    get_byte_buffers,
    lengths_to_offsets,
    to_binary,
    to_lists,
    flatten_lists,
)
from tradespan.llm.support.tasks import MEGABYTE, slice_batches_by_bytes, text_or_empty
from tradespan.llm.tokens.stream_vbyte import pack, unpack
from tradespan.llm.tokens.text_encoder import TextEncoder, smallest_id_type
from tradespan.operators.skew import get_shuffle_partitions
from tradespan.workspace import Scratch, materialize

RANKS_SCHEMA = "rank int, token_id int, occurrences bigint"
SHARDS_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, control binary, data binary"
)

_SHARED_RUNS_BYTES = 20 * MEGABYTE


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write to ``folder``, which must not already contain token files.

    Texts are encoded once into a scratch table, and only the packed data is shuffled. Shards are balanced by document
    count and average at most ``shard_tokens`` tokens.
    """
    spark = docs.sparkSession
    n_ids = max(encoder.n_ids, end_id + 1)
    id_type = smallest_id_type(n_ids)
    with Scratch(spark):
        encoded = materialize(_encode(docs, encoder, end_id, id_type))
        _rank_ids(encoded, n_ids, id_type).write.parquet(f"{folder}/ranks")
        ids_by_rank, n_tokens = _read_ranks(spark, folder)
        ranks_by_id = np.zeros(n_ids, np.uint32)
        ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

        n_shards = max(get_shuffle_partitions(spark), -(-n_tokens // shard_tokens))
        packed = _pack_for_shards(
            encoded, ranks_by_id, id_type, n_shards
        ).repartitionById(n_shards, "shard")
        running_window = (
            Window.partitionBy("shard")
            .orderBy("doc_id", "data")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        start = (
            col("shard_start")
            + F.sum("n_tokens").over(running_window)
            - col("n_tokens")
        )
        records = packed.select(
            "doc_id", start.alias("start"), "n_tokens", "control", "data"
        )
        records.write.parquet(f"{folder}/shards", compression="none")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read token files into a DataFrame with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``as_bytes`` is set, a buffer of little-endian unsigned 32-bit integers.
    """
    ids_by_rank, _ = _read_ranks(spark, folder)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "data", MEGABYTE):
            counts = batch["n_tokens"].to_numpy()
            ids = ids_by_rank.take(unpack(batch["control"], batch["data"], counts))
            ids_column = (to_binary if as_bytes else to_lists)(
                ids, lengths_to_offsets(counts)
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids_column
            )

    output_schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        spark.read.schema(SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .mapInArrow(decode_batches, output_schema)
    )


def _encode(
    docs: DataFrame, encoder: TextEncoder, end_id: int, id_type: np.dtype
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", _SHARED_RUNS_BYTES):
            ids, offsets = flatten_lists(encoder.encode(batch["text"]))
            terminated_ids = to_binary(
                np.insert(ids.astype(id_type), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets) + 1,
                    "ids": terminated_ids,
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        encode_batches, "doc_id bigint, n_tokens bigint, ids binary"
    )


def _rank_ids(encoded: DataFrame, n_ids: int, id_type: np.dtype) -> DataFrame:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in slice_batches_by_bytes(batches, "ids", MEGABYTE):
            counts += np.bincount(
                get_byte_buffers(batch["ids"])[0].view(id_type), minlength=n_ids
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"token_id": seen_ids.astype(np.int32), "occurrences": counts[seen_ids]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_ids, "token_id int, occurrences bigint"
    )
    # This unpartitioned window is bounded by the vocabulary size, not the corpus size.
    rank = row_number().over(Window.orderBy(desc("occurrences"), "token_id")) - 1
    return (
        partial_counts.groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .select(rank.alias("rank"), "*")
    )


def _read_ranks(spark: SparkSession, folder: str) -> tuple[np.ndarray, int]:
    """Return the token ids sorted by rank and the total token count of the corpus."""
    ranks = sorted(spark.read.schema(RANKS_SCHEMA).parquet(f"{folder}/ranks").collect())
    return np.array([row.token_id for row in ranks], "<i4"), sum(
        row.occurrences for row in ranks
    )


def _pack_for_shards(
    encoded: DataFrame, ranks_by_id: np.ndarray, id_type: np.dtype, n_shards: int
) -> DataFrame:
    """Pack each row and add ``shard`` (assigned by ``doc_id`` range) and ``shard_start`` (the shard's token offset)."""
    with_position = encoded.withColumn(
        "position", coalesce("doc_id", lit(np.iinfo(np.int64).min))
    )
    quantiles = percentile_approx(
        "position", [(shard + 1) / n_shards for shard in range(n_shards)], 20 * n_shards
    )
    upper_bounds = np.array(with_position.agg(quantiles).first()[0] or [], np.int64)[
        :-1
    ]

    def assign_shards(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(upper_bounds, positions.to_numpy()), pa.int32())

    shard_sizes = np.zeros(n_shards, np.int64)
    with_shard = with_position.select(
        arrow_udf(assign_shards, "int")("position").alias("shard"), "n_tokens"
    )
    for shard, n_tokens in with_shard.groupBy("shard").sum("n_tokens").collect():
        shard_sizes[shard] = n_tokens
    shard_offsets = lengths_to_offsets(shard_sizes)

    def pack_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "ids", MEGABYTE):
            id_bytes, offsets = get_byte_buffers(batch["ids"])
            control, data = pack(
                ranks_by_id.take(id_bytes.view(id_type)), offsets // id_type.itemsize
            )
            shards = assign_shards(batch["position"])
            new_columns = {
                "control": control,
                "data": data,
                "shard": shards,
                "shard_start": shard_offsets[shards.to_numpy()],
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "n_tokens")} | new_columns
            )

    output_schema = "doc_id bigint, n_tokens bigint, control binary, data binary, shard int, shard_start bigint"
    return with_position.mapInArrow(pack_ranks, output_schema)
