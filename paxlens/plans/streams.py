"""Streaming jobs that maintain tables from the response feed.

Each job processes all available data and returns its table. Rerun with the same ``out_dir`` to
resume. Every delivery is counted exactly once, even if it is late or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxlens.operators.corrections import REVISION_COLUMNS
from paxlens.operators.preprocessing import Scaler
from paxlens.schema import ID, TRAIN
from paxlens.session import output_folder
from paxlens.sources.tables import read_features, read_saved_model, table_path
from paxlens.streaming import feed, monitors
from paxlens.versions import V3_0, ModelVersion, accepts_version_names


def _read_feature_stream(
    spark: SparkSession, data_dir: str, version: ModelVersion
) -> DataFrame:
    stream = feed.read_stream(spark, table_path(spark, data_dir, "survey_feed"))
    return monitors.response_features(stream, version.view)


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{output_folder(spark, out_dir, 'streams')}/{name}"


@accepts_version_names
def stream_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: ModelVersion = V3_0,
) -> DataFrame:
    """Append one feature row per delivery; unlabelled responses have a null target."""
    features_df = monitors.feature_rows(_read_feature_stream(spark, data_dir, version))
    return feed.append_rows(
        features_df, _folder(spark, out_dir, f"{version.name}/features")
    )


@accepts_version_names
def stream_current_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: ModelVersion = V3_0,
) -> DataFrame:
    """Upsert scores for each respondent's latest response, ignoring late-arriving older ones."""
    model = read_saved_model(spark, data_dir, version)
    scores_df = feed.upsert_latest(
        _read_feature_stream(spark, data_dir, version),
        prepare=lambda responses: monitors.score_rows(responses, model),
        key=ID,
        revision=REVISION_COLUMNS,
        folder=_folder(spark, out_dir, f"{version.name}/current_scores"),
    )
    return scores_df.drop("submitted_at")


def stream_daily_satisfaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the satisfaction rate per day and travel type; late data updates earlier days."""
    daily_df = monitors.daily_satisfaction(_read_feature_stream(spark, data_dir, V3_0))
    return feed.write_summary(daily_df, _folder(spark, out_dir, "daily_satisfaction"))


@accepts_version_names
def stream_model_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: ModelVersion = V3_0,
) -> DataFrame:
    """Compute a saved model's weekly confusion matrix and accuracy on labelled responses."""
    model = read_saved_model(spark, data_dir, version)
    weekly_df = monitors.weekly_quality(
        _read_feature_stream(spark, data_dir, version), model
    )
    return feed.write_summary(
        weekly_df, _folder(spark, out_dir, f"{version.name}/weekly_quality")
    )


@accepts_version_names
def stream_input_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: ModelVersion = V3_0,
) -> DataFrame:
    """Compute daily numeric feature drift from the train split, in train standard deviations."""
    train_df = read_features(spark, data_dir, TRAIN, version.view)
    scaler = Scaler.fit(train_df, version.features.numeric)
    drift_df = monitors.daily_drift(
        _read_feature_stream(spark, data_dir, version), scaler
    )
    return feed.write_summary(
        drift_df, _folder(spark, out_dir, f"{version.name}/input_drift")
    )
