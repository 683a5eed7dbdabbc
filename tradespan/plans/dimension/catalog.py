"""Catalog views with stable names for querying the dimension and its two reports in SQL, without this library."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradespan.functions.dates import DateRange
from tradespan.plans.dimension.publishing import PERIODS_VIEW, dimension_table_publish
from tradespan.rules import CLOSED, MIN_GAP_DAYS, OPEN, REPORT_RANGE


def register_views(spark: SparkSession, days: DateRange = REPORT_RANGE) -> list[str]:
    """Create or replace the three views over the published periods, and return their names.

    The views are not materialized, so they reflect each newly published version immediately.
    """
    quarter_starts = ", ".join(f"DATE '{day}'" for day in days.quarter_starts())
    views = {
        "shop_dimension": f"SELECT shop_id, status, valid_from, valid_to FROM {PERIODS_VIEW}",
        "shops_ever_closed": f"SELECT count(DISTINCT shop_id) AS n_shops FROM shop_dimension WHERE status = '{CLOSED}'",
        "shops_open_by_quarter": f"""
            SELECT q_start, count(*) AS n_shops
            FROM shop_dimension LATERAL VIEW explode(array({quarter_starts})) quarters AS q_start
            WHERE status = '{OPEN}' AND q_start BETWEEN valid_from AND valid_to
            GROUP BY q_start""",
    }
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return list(views)


def shop_status_sql_catalog(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    days: DateRange = REPORT_RANGE,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Publish ``shop_dimension``, ``shops_ever_closed`` and ``shops_open_by_quarter`` in the session's catalog.

    Returns the rows of all three as plain SQL finds them, each with its ``relation_name``.
    """
    dimension_table_publish(spark, source, output=output, min_gap_days=min_gap_days)
    relations = (
        spark.sql(f"SELECT '{name}' AS relation_name, * FROM {name}")
        for name in register_views(spark, days)
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), relations
    )
    return combined.select(
        "relation_name",
        "shop_id",
        "status",
        "valid_from",
        "valid_to",
        "q_start",
        "n_shops",
    )
