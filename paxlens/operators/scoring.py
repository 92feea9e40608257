"""Scoring DataFrames with a model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, expr, xxhash64

from paxlens.functions.columns import margin_to_prediction, margin_to_probability
from paxlens.schema import TARGET
from paxlens.session import checkpoint, ensure_min_partitions

SCORES = ("margin", "probability", "prediction")

# Up to this many feature combinations, large inputs are mostly duplicates and worth grouping first.
MAX_CELLS_TO_GROUP = 10_000_000
# Above that, group before expensive passes if a feature row occurs at least this often on average.
MIN_REPEATS_TO_GROUP = 2


class Model(Protocol):
    """Scoring and evaluation interface implemented by saved ensembles and fitted classifiers."""

    @property
    def columns(self) -> Sequence[str]:
        """The feature columns that the model reads."""

    @property
    def n_cells(self) -> int:
        """The number of feature combinations that the model could distinguish."""

    def margin(self) -> Column:
        """Return the log-odds of the positive class."""

    def swapped_margins(
        self, columns: Sequence[str], donor: Callable[[str], Column]
    ) -> Column:
        """Return a margin for each of ``columns``, with only that column replaced via ``donor``."""


def is_compact(model: Model) -> bool:
    """Return whether the model has few enough feature combinations to group rows before scoring."""
    return model.n_cells <= MAX_CELLS_TO_GROUP


def with_scores(df: DataFrame, model: Model) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction``, without a shuffle."""
    return df.withColumn("margin", model.margin()).withColumns(
        {
            "probability": margin_to_probability("margin"),
            "prediction": margin_to_prediction("margin"),
        }
    )


def _is_mostly_duplicates(df: DataFrame, columns: Sequence[str]) -> bool:
    """Estimate duplication in one scan. This affects only the execution strategy, not results."""
    distinct_count = approx_count_distinct(xxhash64(*columns))
    n_rows, n_distinct = df.agg(count("*"), distinct_count).first()
    return n_rows >= MIN_REPEATS_TO_GROUP * n_distinct


def weighted_feature_rows(df: DataFrame, model: Model, weight: str = "1L") -> DataFrame:
    """Return the model's columns with a row count ``n``, for reuse across expensive passes.

    Heavily duplicated rows are aggregated and checkpointed, so those passes scale with the number
    of distinct feature rows. ``weight`` is a SQL expression for each input row's count.
    """
    features_df = df.select(*model.columns, expr(f"{weight} AS n"))
    if is_compact(model) or _is_mostly_duplicates(df, model.columns):
        features_df = checkpoint(
            features_df.groupBy(*model.columns).agg(F.sum("n").alias("n"))
        )
    return ensure_min_partitions(features_df)


def label_counts(label: str = TARGET) -> list[Column]:
    """Convert a 0/1 label to the count columns ``positives`` and ``negatives``."""
    return [col(label).alias("positives"), (1 - col(label)).alias("negatives")]


def labelled_feature_rows(
    df: DataFrame, model: Model, keys: Sequence[str] = (), label: str = TARGET
) -> DataFrame:
    """Return the keys, model columns and label counts, pre-aggregated if the model is compact."""
    columns = list(dict.fromkeys([*keys, *model.columns]))
    features_df = df.select(*columns, *label_counts(label))
    if not is_compact(model):
        return features_df
    return features_df.groupBy(*columns).agg(
        *(F.sum(c).alias(c) for c in ("positives", "negatives"))
    )


def scored_outcomes(
    df: DataFrame, model: Model, keys: Sequence[str] = (), label: str = TARGET
) -> DataFrame:
    """Return the common evaluation input: keys, ``margin``, ``positives`` and ``negatives``."""
    features_df = labelled_feature_rows(df, model, keys, label)
    return features_df.select(
        *keys, model.margin().alias("margin"), "positives", "negatives"
    )
