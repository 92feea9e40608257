"""Scoring and evaluation of the saved models.

Jobs that accept ``model_dir`` can load a trained version from that directory instead.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from paxlens.functions.columns import (
    posexplode_nonempty,
    literal_array,
    lookup_name,
    margin_to_probability,
)
from paxlens.functions.frames import fill_missing_keys
from paxlens.operators import evaluation
from paxlens.operators.scoring import (
    SCORES,
    label_counts,
    labelled_feature_rows,
    scored_outcomes,
    with_scores,
)
from paxlens.operators.views import FEATURE_VIEWS
from paxlens.plans.features import labelled_features
from paxlens.schema import ID, SPLITS, TARGET, TEST, TRAIN
from paxlens.session import (
    run_concurrently,
    output_folder,
    create_local_frame,
    ensure_min_partitions,
)
from paxlens.sources import snapshots
from paxlens.sources.tables import (
    union_splits,
    read_cleaned,
    read_features,
    read_saved_model,
)
from paxlens.versions import (
    V1_0,
    V1_1,
    V3_0,
    VERSIONS,
    ModelVersion,
    accepts_version_names,
)

SEGMENT = ("is_personal_travel", "is_business_class")


def _test_outcomes(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion,
    model_dir: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    test_df = read_features(spark, data_dir, TEST, version.view)
    return scored_outcomes(
        test_df, read_saved_model(spark, data_dir, version, model_dir), keys
    )


def _outcomes_by_split(
    spark: SparkSession, data_dir: str, version: ModelVersion, model_dir: str | None
) -> DataFrame:
    features_df = labelled_features(spark, data_dir, version.view)
    return scored_outcomes(
        features_df, read_saved_model(spark, data_dir, version, model_dir), ["split"]
    )


def margins_of_cleaned(
    spark: SparkSession, data_dir: str, versions: Sequence[ModelVersion]
) -> Column:
    """Build an array of per-version margins from cleaned columns, so all views share one scan."""

    def build_margin(version: ModelVersion) -> Column:
        model = read_saved_model(spark, data_dir, version)
        view = FEATURE_VIEWS[version.view]
        return model.margin(model.vector(lambda name: expr(view[name])))

    return array(*run_concurrently(spark, build_margin, versions))


def _fill_missing_groups(report_df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Ensure a row for every split, including empty ones, and each ``key`` in ``range(n_keys)``."""
    pairs = itertools.product(range(n_keys), SPLITS)
    groups_df = create_local_frame(
        report_df.sparkSession, pairs, f"{key} int, split string"
    )
    return groups_df.join(report_df, [key, "split"], "left")


@accepts_version_names
def score_respondents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: ModelVersion = V3_0,
    model_dir: str | None = None,
) -> DataFrame:
    """Write margin, probability and prediction for both splits to the version's scores table."""
    features_df = labelled_features(spark, data_dir, version.view)
    scored_df = with_scores(
        features_df, read_saved_model(spark, data_dir, version, model_dir)
    )
    table_path = f"{output_folder(spark, out_dir, 'scores')}/{version.name}/scores"
    return snapshots.publish(scored_df.select("split", ID, *SCORES), table_path)


@accepts_version_names
def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion = V3_0,
    model_dir: str | None = None,
) -> DataFrame:
    """Count predictions by true and predicted class on both splits."""
    # Add placeholder rows with null counts so an empty split still gets all four cells.
    splits_df = create_local_frame(
        spark, [(split,) for split in SPLITS], "split string"
    )
    outcomes_df = _outcomes_by_split(spark, data_dir, version, model_dir)
    padded_df = outcomes_df.unionByName(splits_df, allowMissingColumns=True)
    return evaluation.confusion_table(padded_df, ["split"])


@accepts_version_names
def per_class_scores(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion = V1_1,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute per-class precision, recall and F1 on the test split, with their two averages."""
    return evaluation.class_report(_test_outcomes(spark, data_dir, version, model_dir))


@accepts_version_names
def exact_roc_auc(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion = V1_0,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC on both splits, for any number of distinct margins."""
    outcomes_df = _outcomes_by_split(spark, data_dir, version, model_dir)
    summary_df = evaluation.ranking_summary(outcomes_df, ["split"])
    count_columns = ["n_positive", "n_negative", "n_margins"]
    return fill_missing_keys(
        summary_df.select("split", *count_columns, "auc"),
        "split",
        SPLITS,
        zero=count_columns,
    )


@accepts_version_names
def roc_curve(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion = V1_1,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the corner points of the exact ROC curve on the test split."""
    return evaluation.roc_points(_test_outcomes(spark, data_dir, version, model_dir))


@accepts_version_names
def approx_roc_curve(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion = V1_0,
    model_dir: str | None = None,
) -> DataFrame:
    """Approximate the train ROC curve (101 points) and its AUC (within 0.0004) without a sort."""
    train_df = ensure_min_partitions(
        read_features(spark, data_dir, TRAIN, version.view)
    )
    margin = read_saved_model(spark, data_dir, version, model_dir).margin()
    return evaluation.sketched_roc(train_df.select(TARGET, margin.alias("margin")))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved versions to show the cost of dropping features and the train-test gap."""
    cleaned_df = union_splits(lambda split: read_cleaned(spark, data_dir, split))
    margins = margins_of_cleaned(spark, data_dir, list(VERSIONS.values()))
    outcomes_df = ensure_min_partitions(cleaned_df).select(
        posexplode_nonempty(margins, "model", "margin"), "split", *label_counts()
    )
    metrics_df = evaluation.score_report(
        outcomes_df, ["model", "split"], cleaned_df.count() * len(VERSIONS)
    )
    zero_fill_columns = [
        name for name in metrics_df.columns if name.startswith(("weighted", "support"))
    ]
    report_df = _fill_missing_groups(metrics_df, "model", len(VERSIONS)).fillna(
        0, subset=zero_fill_columns
    )
    return report_df.select(
        lookup_name(list(VERSIONS), "model").alias("model_version"), "*"
    ).drop("model")


def scores_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's test metrics by travel type and business class."""
    outcomes_df = _test_outcomes(spark, data_dir, V3_0, keys=SEGMENT).withColumn(
        "expected", margin_to_probability("margin") * expr("positives + negatives")
    )
    n = evaluation.support()
    return evaluation.ranking_summary(outcomes_df, SEGMENT, carry=["expected"]).select(
        *SEGMENT,
        n.alias("n"),
        (col("n_positive") / n).alias("satisfied_share"),
        (col("expected") / n).alias("mean_probability"),
        evaluation.accuracy().alias("accuracy"),
        "auc",
    )


def scores_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and final models on train to find routes hurt by dropping features."""
    route_key = "flight_distance"
    train_df = ensure_min_partitions(
        read_cleaned(spark, data_dir, TRAIN).filter(col(route_key).isNotNull())
    )
    scored_df = train_df.withColumn(
        "margins", margins_of_cleaned(spark, data_dir, [V1_1, V3_0])
    )
    outcomes_df = scored_df.select(
        route_key,
        posexplode_nonempty("margins", "model", "margin"),
        expr("bigint((margins[0] > 0) != (margins[1] > 0)) AS n_disagree"),
        *label_counts(),
    )
    summary_df = evaluation.ranking_summary(
        outcomes_df, [route_key, "model"], carry=["n_disagree"]
    )
    return summary_df.groupBy(route_key).agg(
        F.max(evaluation.support()).alias("n"),
        F.max("n_disagree").alias("n_disagree"),
        expr("max(auc) FILTER (WHERE model = 0) AS auc_baseline"),
        expr("max(auc) FILTER (WHERE model = 1) AS auc_final"),
    )


@accepts_version_names
def boosting_round_curve(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion = V3_0,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute accuracy and AUC per split and boosting round, to show how many trees are needed."""
    model = read_saved_model(spark, data_dir, version, model_dir)
    features_df = labelled_feature_rows(
        labelled_features(spark, data_dir, version.view), model, ["split"]
    )
    stage_margins = posexplode_nonempty(model.staged_margins(), "stage", "margin")
    outcomes_df = features_df.select("split", stage_margins, "positives", "negatives")
    summary_df = evaluation.ranking_summary(outcomes_df, ["split", "stage"])
    return _fill_missing_groups(summary_df, "stage", len(model.tree_numbers)).select(
        "split",
        literal_array(model.tree_numbers, "int")[col("stage")].alias("tree_no"),
        evaluation.accuracy().alias("accuracy"),
        "auc",
    )
