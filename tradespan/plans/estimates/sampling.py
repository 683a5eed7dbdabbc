"""Estimates based on shop-level sampling. Row-level sampling would introduce false gaps in activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, datediff, lit

from tradespan import operators as ops
from tradespan.rules import MIN_GAP_DAYS
from tradespan.sources.inputs import read_activity
from tradespan.workspace import materialize


def sampled_closure_estimate(
    spark: SparkSession,
    source: str,
    *,
    one_in: int = 10,
    seed: int = 0,
    min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Estimate how many shops ever closed, using the full activity history of one in ``one_in`` shops."""
    # Counting all shops already requires a full scan of the log. Materialize the day blocks to avoid a second one.
    blocks = materialize(
        ops.day_blocks(read_activity(spark, source), min_gap_days=min_gap_days)
    )
    sample = ops.sample_entities(blocks, "shop_id", one_in, seed)
    reopenings = ops.with_previous_day(sample.rows).filter(
        datediff("first_day", "previous_day") >= min_gap_days
    )
    n_closed = count_distinct("shop_id")
    return reopenings.agg(
        lit(sample.n_entities).cast("long").alias("n_shops"),
        lit(sample.n_drawn).cast("long").alias("n_sampled"),
        n_closed.alias("n_sampled_closed"),
        (n_closed.cast("double") * sample.n_entities / max(sample.n_drawn, 1)).alias(
            "estimate"
        ),
    )
