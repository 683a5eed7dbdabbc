"""Exact quantiles for low-cardinality columns, such as durations in days.

A histogram of such a column is as compact as a quantile sketch and also supports map-side aggregation, but is exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def ranked_histogram(
    df: DataFrame, keys: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Build a cumulative histogram with one row per key and non-null value of ``column``.

    Each row has the value's ``frequency``, its cumulative count ``up_to`` and the key's total count ``n_values``.
    ``extra_aggs`` are additional aggregates computed per key and value.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("frequency"), *extra_aggs)
    )
    window = Window.partitionBy(*keys).orderBy(column)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "up_to": F.sum("frequency").over(window),
            "n_values": F.sum("frequency").over(unbounded_window),
        }
    )


def quantile(column: str, per_mille: Column | int) -> Column:
    """Return an aggregate over a ranked histogram that selects the value at rank ``ceil(n_values * per_mille / 1000)``."""
    return F.min(when(col("up_to") * 1000 >= col("n_values") * per_mille, col(column)))
