"""Features, scores and metrics for incoming responses, from streaming or batch DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    posexplode,
    trunc,
    try_divide,
    when,
)

from paxlens.functions.columns import literal_array, lookup_name
from paxlens.operators.corrections import REVISION_COLUMNS
from paxlens.operators.evaluation import accuracy, confusion_counts
from paxlens.operators.preprocessing import Scaler
from paxlens.operators.scoring import SCORES, Model, label_counts, with_scores
from paxlens.operators.views import clean, feature_view
from paxlens.schema import ID, TARGET
from paxlens.streaming.feed import deduplicate_deliveries

_DELIVERY_COLUMNS = ("delivery_id", "received_at", "submitted_at")


def response_features(feed_df: DataFrame, view: int) -> DataFrame:
    """Build a feature view of the feed, with the delivery columns and ``id`` first.

    Unlike in the train and test splits, a response with no satisfaction answer has a null label.
    """
    cleaned_df = clean(feed_df, carry=[*_DELIVERY_COLUMNS, "satisfaction"])
    label = when(col("satisfaction").isNotNull(), col(TARGET))
    return feature_view(
        cleaned_df.withColumn(TARGET, label), view, carry=[*_DELIVERY_COLUMNS, ID]
    )


def _response_day() -> Column:
    return coalesce("submitted_at", "received_at").cast("date")


def _select_deduplicated(features_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` once per delivery, pruning the rest before the deduplication shuffle."""
    return deduplicate_deliveries(features_df.select("delivery_id", *columns))


def feature_rows(features_df: DataFrame) -> DataFrame:
    """Return one row of features per delivery."""
    return _select_deduplicated(
        features_df,
        *(name for name in features_df.columns if name not in _DELIVERY_COLUMNS),
    )


def score_rows(features_df: DataFrame, model: Model) -> DataFrame:
    """Score each response, keeping the revision columns that identify the latest one per id."""
    return with_scores(features_df, model).select(ID, *REVISION_COLUMNS, *SCORES)


def daily_satisfaction(features_df: DataFrame) -> DataFrame:
    """Compute delivery counts and the satisfaction rate by submission date and travel type."""
    return (
        _select_deduplicated(
            features_df,
            _response_day().alias("survey_day"),
            "is_personal_travel",
            TARGET,
        )
        .groupBy("survey_day", "is_personal_travel")
        .agg(
            count("*").alias("n"),
            count(TARGET).alias("n_labelled"),
            count_if(col(TARGET) == 1).alias("n_satisfied"),
        )
        .withColumn("satisfied_share", try_divide("n_satisfied", "n_labelled"))
    )


def weekly_quality(features_df: DataFrame, model: Model) -> DataFrame:
    """Compute confusion counts and accuracy on labelled deliveries per week (starting Monday)."""
    week_start = trunc(_response_day(), "week").alias("week_start")
    labelled_df = _select_deduplicated(
        features_df.filter(col(TARGET).isNotNull()), week_start, TARGET, *model.columns
    )
    scored_df = labelled_df.select(
        "week_start", model.margin().alias("margin"), *label_counts()
    )
    return confusion_counts(scored_df, ["week_start"]).select(
        "week_start",
        "true_positives",
        "false_positives",
        expr("n_negative - false_positives AS true_negatives"),
        expr("n_positive - true_positives AS false_negatives"),
        accuracy().alias("accuracy"),
    )


def daily_drift(features_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each feature's mean shift per arrival date, in the scaler's standard deviations."""
    feature_names = list(scaler.moments)
    moments = scaler.moments.values()
    received_day = col("received_at").cast("date").alias("received_day")
    stats_sql = ", ".join(
        f"struct(count({name}) AS n, avg({name}) AS mean)" for name in feature_names
    )
    baseline_mean = literal_array([m.mean for m in moments], "double")[col("number")]
    baseline_scale = literal_array([m.scale for m in moments], "double")[col("number")]
    return (
        _select_deduplicated(features_df, received_day, *feature_names)
        .groupBy("received_day")
        .agg(expr(f"array({stats_sql}) AS figures"))
        .select("received_day", posexplode("figures").alias("number", "day"))
        .filter("day.n > 0")
        .select(
            "received_day",
            lookup_name(feature_names, "number").alias("feature"),
            "day.n",
            col("day.mean").alias("day_mean"),
            ((col("day.mean") - baseline_mean) / baseline_scale).alias("shift"),
        )
    )
