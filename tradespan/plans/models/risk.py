"""Predict which active shops are about to become inactive."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
)

from tradespan import operators as ops
from tradespan.functions.dates import DAYS_PER_YEAR, overlap_day_count
from tradespan.functions.values import total
from tradespan.plans.volume import deduplicate_uploads
from tradespan.rules import MIN_GAP_DAYS, SHOP
from tradespan.sources.inputs import read_table
from tradespan.workspace import materialize

_HORIZON_DAYS = 92
_RECENT_DAYS = 14
_REGULARISATION = 0.003


def closure_risk_model(
    spark: SparkSession,
    source: str,
    *,
    cutoff: dt.date = dt.date(2022, 10, 1),
    min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Return the next-quarter inactivity ``risk`` and the actual outcome for each shop active before ``cutoff``.

    The model uses only activity before the cutoff. Later rows are used to derive the ``went_silent`` label.
    """
    activity = read_table(spark, source, "shop_activity")
    scores = score_shops(
        activity.filter(col("trans_date") < cutoff), cutoff, min_gap_days
    )
    label_activity = activity.filter(
        col("trans_date") > cutoff - dt.timedelta(min_gap_days)
    )
    outcomes = _compute_regularity_features(
        label_activity, cutoff, min_gap_days
    ).filter(col("cutoff") == cutoff)
    return scores.join(outcomes.select("shop_id", "went_silent"), "shop_id")


def score_shops(
    past_activity: DataFrame, cutoff: dt.date, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Fit a logistic regression on all earlier quarterly cutoffs and predict each active shop's ``risk``."""
    examples = materialize(
        _compute_regularity_features(past_activity, cutoff, min_gap_days)
        .join(_compute_volume_features(past_activity, cutoff), ["shop_id", "cutoff"])
        .select(
            "shop_id",
            "cutoff",
            _build_feature_vector().alias("features"),
            col("went_silent").cast("double").alias("label"),
        )
    )
    training_set = examples.filter(col("cutoff") < cutoff)
    scoring_set = examples.filter(col("cutoff") == cutoff)
    n_examples, n_positive = training_set.agg(count("*"), total("label")).first()
    if n_positive in (0, n_examples):
        # A classifier needs both classes in the training set, so fall back to Laplace's rule of succession.
        return scoring_set.select(
            "shop_id", lit((n_positive + 1) / (n_examples + 2)).alias("risk")
        )
    model = LogisticRegression(regParam=_REGULARISATION).fit(training_set)
    return model.transform(scoring_set).select(
        "shop_id", vector_to_array("probability")[1].alias("risk")
    )


def _compute_regularity_features(
    activity: DataFrame, last_cutoff: dt.date, min_gap_days: int
) -> DataFrame:
    """Compute trading regularity features and the ``went_silent`` label for the shops active at each cutoff."""

    def shift_cutoff(offset_days: int) -> Column:
        return date_add("cutoff", offset_days)

    ends_closure = (datediff("first_day", "previous_day") >= min_gap_days) & (
        col("first_day") < col("cutoff")
    )
    gap_before = (date_add("previous_day", 1), date_sub("first_day", 1))
    gap_after = (date_add("last_day", 1), date_sub("resumed", 1))
    horizon, horizon_last_year = (
        (shift_cutoff(-lag), shift_cutoff(_HORIZON_DAYS - 1 - lag))
        for lag in (0, DAYS_PER_YEAR)
    )
    # A shop can be active only at cutoffs during or shortly after one of its blocks, regardless of the log's length.
    offset_bounds = (
        _quarters_before_last_cutoff(bound, last_cutoff)
        for bound in (col("first_day"), date_add("last_day", min_gap_days))
    )
    offsets = array_distinct(
        flatten(collect_set(sequence(*offset_bounds)).over(Window.partitionBy(*SHOP)))
    )
    return (
        ops.with_previous_day(ops.day_blocks(activity, min_gap_days=min_gap_days))
        .withColumn(
            "resumed",
            lead("first_day").over(Window.partitionBy(*SHOP).orderBy("block_start")),
        )
        .withColumn("steps", offsets)
        .withColumn("steps", explode("steps"))
        .filter(col("steps") >= 0)
        .withColumn("cutoff", date_sub(lit(last_cutoff), _HORIZON_DAYS * col("steps")))
        .groupBy("shop_id", "cutoff")
        .agg(
            datediff("cutoff", F.max(ops.last_active_before("cutoff"))).alias(
                "days_since_trade"
            ),
            datediff("cutoff", F.min("first_day")).alias("age"),
            F.sum(
                ops.active_days_within(shift_cutoff(-_RECENT_DAYS), shift_cutoff(-1))
            ).alias("recent_days"),
            F.sum(
                ops.active_days_within(shift_cutoff(-_HORIZON_DAYS), shift_cutoff(-1))
            ).alias("quarter_days"),
            count_if(ends_closure).alias("n_closures"),
            total(overlap_day_count(gap_before, horizon_last_year), ends_closure).alias(
                "closed_last_year"
            ),
            bool_or(overlap_day_count(gap_after, horizon) >= min_gap_days - 1).alias(
                "went_silent"
            ),
        )
        .filter(col("days_since_trade") < min_gap_days)
    )


def _compute_volume_features(
    past_activity: DataFrame, last_cutoff: dt.date
) -> DataFrame:
    """Sum each shop's sales over the quarter and the two weeks before each cutoff."""
    day = col("trans_date")
    has_sales = col("n_trans") > 0
    return (
        deduplicate_uploads(past_activity)
        .withColumn(
            "cutoff",
            date_sub(
                lit(last_cutoff),
                _HORIZON_DAYS * _quarters_before_last_cutoff(day, last_cutoff),
            ),
        )
        .groupBy("shop_id", "cutoff")
        .agg(
            total("n_trans", has_sales).alias("quarter_sales"),
            total(
                "n_trans", has_sales & (datediff("cutoff", day) <= _RECENT_DAYS)
            ).alias("recent_sales"),
        )
    )


def _quarters_before_last_cutoff(day: Column, last_cutoff: dt.date) -> Column:
    """Return the number of quarters from the first cutoff after ``day`` to ``last_cutoff``."""
    return floor((datediff(lit(last_cutoff), day) - 1) / _HORIZON_DAYS).cast("int")


def _build_feature_vector() -> Column:
    trading_rate = col("quarter_days") / least("age", lit(_HORIZON_DAYS))
    expected_sales = col("recent_days") * col("quarter_sales") / col("quarter_days")
    # Additive smoothing prevents low sales counts from producing a spurious trend.
    trend = log((col("recent_sales") + 50) / (expected_sales + 50))
    features = {
        "silence": log("days_since_trade"),
        "missed trading days": log1p((col("days_since_trade") - 1) * trading_rate),
        "trades rarely": exp(-10 * trading_rate),
        "age": log("age"),
        "earlier closures": log1p("n_closures"),
        "closed this season last year": sqrt(col("closed_last_year") / _HORIZON_DAYS),
        "falling sales": least(greatest(-trend, lit(0)), lit(1)),
    }
    return array_to_vector(array(*features.values()))
