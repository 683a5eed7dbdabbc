"""Run vectorized functions on Spark partitions in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradespan.llm.support.arrays import get_byte_buffers
from tradespan.operators.skew import get_shuffle_partitions

MEGABYTE = 1 << 20

_OUTPUT_BATCH_ROWS = 50_000

Columns = Mapping[str, np.ndarray]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. A string over the limit gets its own slice."""
    _, offsets = get_byte_buffers(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield values[start:end]
        start = end


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of one string or binary ``column``."""
    for batch in batches:
        start = 0
        for chunk in slice_by_bytes(batch[column], max_bytes):
            yield batch.slice(start, len(chunk))
            start += len(chunk)


def with_text_fields(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    slice_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to ``text`` and add the struct fields in ``schema`` as columns, replacing any of the same name."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slice_by_bytes(batch, slice_bytes))

    result_col = arrow_udf(process_batches, schema)(text_or_empty())
    return docs.withColumns(
        {name: result_col[name] for name in StructType.fromDDL(schema).names}
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of at least two rows. Keys must be integers, and the caller must bound group size.

    Groups are sliced from sorted batches, which is far cheaper than one batch per group for millions of small groups.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _batch_results(
            filter(None, map(func, _iter_groups(batches, keys))), arrow_schema
        )

    # Set the partition count explicitly, because AQE would size partitions by bytes rather than by compute cost.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
        process_partition, schema
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        key_values = np.stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0))
                + 1
            ).tolist(),
        ]
        yield from (
            batch[start:end]
            for start, end in zip(starts, starts[1:])
            if end - start > 1
        )
        pending = [batch[starts[-1] :]]
    yield from (group for group in pending if len(group) > 1)


def _batch_results(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(parts: list[Columns]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate([part[name] for part in parts]) for name in schema.names],
            schema=schema,
        )

    buffer, n_rows = [], 0
    for result in results:
        buffer.append(result)
        n_rows += len(result[schema.names[0]]) + 1
        if n_rows >= _OUTPUT_BATCH_ROWS:
            yield build_batch(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield build_batch(buffer)
