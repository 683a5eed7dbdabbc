"""Helpers for idempotent micro-batch processing with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tradespan.sources.stored import StoredTable
from tradespan.workspace import Scratch

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored alongside its tables in ``output``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes all available input
    and stops, and the next run resumes from the checkpoint.

    Intermediate tables are scoped to their micro-batch. State can outgrow the heap, so the state store defaults to
    RocksDB unless the session has configured a provider.
    """
    spark = stream.sparkSession
    spark.conf.set(
        _STATE_STORE_SETTING,
        spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER),
    )

    def process_with_scratch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark):
            process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_scratch).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch is not yet committed to ``table``. Spark may replay the last batch after a restart."""
    last_batch_id = table.progress.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"got batch {batch_id} after batch {last_batch_id}: the checkpoint belongs to other tables"
        )
    return batch_id > last_batch_id


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add ``batch_id`` as the first column."""
    return df.select(lit(batch_id).cast("long").alias("batch_id"), "*")
