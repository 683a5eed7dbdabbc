"""Change detection between two versions of a history table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tradespan.rules import PERIOD_COLUMNS, SHOP

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def compare_periods(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = SHOP
) -> DataFrame:
    """Diff two history tables by entity key and ``valid_from``. See ``compare_versions`` for the output columns."""
    combined = old.select(*keys, *PERIOD_COLUMNS, lit(False).alias("_is_new")).union(
        new.select(*keys, *PERIOD_COLUMNS, lit(True))
    )
    return compare_versions(combined, col("_is_new"), keys)


def compare_versions(
    periods: DataFrame, is_new: Column, keys: Sequence[str] = SHOP
) -> DataFrame:
    """Diff the old and new versions in ``periods`` by entity key and ``valid_from``.

    ``change_kind`` is insert, update or delete, or null for an unchanged period. ``old_status``, ``old_valid_to``,
    ``new_status`` and ``new_valid_to`` are null when the period is missing from that version.
    """
    version_aggs = {
        f"{version}_{name}": F.max(when(condition, col(name)))
        for version, condition in (("old", ~is_new), ("new", is_new))
        for name in ("status", "valid_to")
    }
    is_unchanged = col("old_status").eqNullSafe(col("new_status")) & (
        col("old_valid_to") == col("new_valid_to")
    )
    change_kind = (
        when(col("old_valid_to").isNull(), INSERT)
        .when(col("new_valid_to").isNull(), DELETE)
        .when(~is_unchanged, UPDATE)
    )
    return (
        periods.groupBy(*keys, "valid_from")
        .agg(*(expr.alias(name) for name, expr in version_aggs.items()))
        .select(*keys, "valid_from", change_kind.alias("change_kind"), *version_aggs)
    )
