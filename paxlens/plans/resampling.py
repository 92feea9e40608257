"""Reproducible folds, samples and label permutations of the train split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paxlens.models.control import SHUFFLE_SEED
from paxlens.operators.preprocessing import Moments, Scaler
from paxlens.operators.sampling import (
    N_FOLDS,
    sample_exactly,
    with_permuted_columns,
    with_folds,
)
from paxlens.schema import ID, TARGET, TRAIN
from paxlens.session import create_local_frame
from paxlens.sources.tables import read_cleaned, read_features
from paxlens.versions import V2_1, V3_0, ModelVersion, accepts_version_names

SAMPLE_SIZE = 5_000
SAMPLE_SEED = 99


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train respondents to five cross-validation folds, contiguous by id per class."""
    return with_folds(read_cleaned(spark, data_dir, TRAIN).select(ID, TARGET))


@accepts_version_names
def fold_scaling(
    spark: SparkSession, data_dir: str, version: ModelVersion = V2_1
) -> DataFrame:
    """Return each fold's training scaler statistics and its standardized held-out mean.

    Per-fold moments are computed in one scan; a fold's training statistics are merged from the
    moments of the other four folds.
    """
    features = version.features.numeric
    train_df = with_folds(read_features(spark, data_dir, TRAIN, version.view))
    summaries = train_df.groupBy("fold").agg(*map(Moments.of, features)).collect()
    fold_moments = {
        row.fold: Scaler.from_row(row, features).moments for row in summaries
    }

    def summarize_fold(fold: int, name: str) -> tuple:
        other_moments = (
            fold_moments[other][name] for other in sorted(fold_moments) if other != fold
        )
        train = reduce(Moments.merge, other_moments, Moments())
        held_out = fold_moments[fold][name] if fold in fold_moments else Moments()
        scaled_mean = (
            (held_out.mean - train.mean) / train.scale
            if train.n and held_out.n
            else None
        )
        return fold, name, train.n, train.mean, train.std, scaled_mean

    return create_local_frame(
        spark,
        [summarize_fold(fold, name) for fold in range(N_FOLDS) for name in features],
        "fold int, feature string, n_fit bigint, fit_mean double, fit_std double, "
        "held_out_mean double",
    )


@accepts_version_names
def sample_respondents(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion = V3_0,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Draw a simple random sample of 5,000 train feature rows, deterministic for a given seed."""
    return sample_exactly(
        read_features(spark, data_dir, TRAIN, version.view), SAMPLE_SIZE, seed
    )


def shuffle_target(
    spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED
) -> DataFrame:
    """Randomly permute the train labels for use in a negative control model."""
    labels = read_cleaned(spark, data_dir, TRAIN).select(ID, TARGET)
    return with_permuted_columns(labels, [ID, TARGET], seed).selectExpr(
        ID, TARGET, f"donor.{ID} AS donor_id", f"donor.{TARGET} AS shuffled_satisfied"
    )
