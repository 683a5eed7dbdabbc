"""Shared column expressions for periods, labels, totals and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, struct, trim, when


def period_struct(
    status: str, valid_from: Column, valid_to: Column, *extra_cols: Column | str
) -> Column:
    """Build a struct of ``status``, ``valid_from`` and ``valid_to``, followed by any ``extra_cols``."""
    return struct(
        lit(status).alias("status"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        *extra_cols
    )


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or null if the divisor is not positive."""
    return when(divisor > 0, dividend / divisor)


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")
