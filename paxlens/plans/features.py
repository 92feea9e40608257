"""Jobs that build the cleaned and feature views of both splits and apply preprocessing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, size, when

from paxlens.functions.columns import quoted
from paxlens.functions.frames import union_with_label
from paxlens.functions.rowwise import row_count, row_mean, row_median
from paxlens.operators.preprocessing import OneHotEncoder, Preprocessor, Scaler
from paxlens.operators.profile import control_totals
from paxlens.operators.views import FEATURE_VIEW_NAME, enforce_types, publish_views
from paxlens.schema import (
    CATEGORICAL_FEATURES,
    ID,
    RATINGS,
    SPLITS,
    TARGET,
    TEST,
    TRAIN,
)
from paxlens.session import output_folder
from paxlens.sources import snapshots
from paxlens.sources.tables import (
    union_splits,
    read_cleaned,
    read_features,
    read_raw,
    table_path,
)
from paxlens.versions import V1_1, V2_1, ModelVersion, accepts_version_names

log = logging.getLogger(__name__)


def clean_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both splits with short names, 0/1 flags and an imputed whole-minute arrival delay."""
    return union_splits(lambda split: read_cleaned(spark, data_dir, split))


def labelled_features(spark: SparkSession, data_dir: str, view: int) -> DataFrame:
    """Return a feature view of both splits; ``split`` and ``id`` are identifiers, not features."""
    return union_splits(lambda split: read_features(spark, data_dir, split, view))


def features_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline view: every cleaned column except gender."""
    return labelled_features(spark, data_dir, 1)


def features_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reduced view.

    Drops weak features, imputes skipped ratings as neutral and encodes class as a binary flag.
    """
    return labelled_features(spark, data_dir, 2)


def features_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact view: eight ratings combined into a cabin and a service rating."""
    return labelled_features(spark, data_dir, 3)


def features_v4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final view: the compact view without the arrival delay."""
    return labelled_features(spark, data_dir, 4)


def _resolve_raw_table(
    spark: SparkSession, data_dir: str, split: str, lasting: bool
) -> str:
    """Return the SQL table reference for a raw split.

    With ``lasting``, reference the Parquet path, which outlives the session. Otherwise register
    a temp view so the files are listed only once.
    """
    name = f"{split}_raw"
    if lasting:
        return f"parquet.{quoted(table_path(spark, data_dir, name))}"
    read_raw(spark, data_dir, split).createOrReplaceTempView(name)
    return name


def build_views(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish all ten named views and return control totals for each of their columns.

    View names range from ``train_cleaned`` to ``test_features_v4``.
    """
    raw_tables = {
        split: _resolve_raw_table(spark, data_dir, split, bool(database))
        for split in SPLITS
    }
    names = publish_views(spark, raw_tables, database)
    totals = union_with_label(
        {name: control_totals(spark.table(name)) for name in names}, "view_name"
    )
    return totals.select("view_name", "column_name", "n_rows", "n_filled", "total")


@accepts_version_names
def load_typed_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: ModelVersion = V1_1,
    strict: bool = False,
) -> DataFrame:
    """Write a version's view with the registered types, for consumers that reject nulls.

    Complete rows go to a table named after the view; rows with a null in an integer column go
    to ``<view>_quarantine``. Returns each respondent's acceptance status and null columns. With
    ``strict``, an incomplete row fails the job before anything is written.
    """
    names = {
        split: FEATURE_VIEW_NAME.format(split=split, view=version.view)
        for split in SPLITS
    }
    typed_df = enforce_types(labelled_features(spark, data_dir, version.view))
    is_incomplete = size("null_columns") > 0
    if strict and (row := typed_df.filter(is_incomplete).first()):
        raise ValueError(
            f"{names[row.split]}: id {row[ID]} has no {', '.join(row.null_columns)}"
        )
    view_name = when(col("split") == TRAIN, names[TRAIN]).otherwise(names[TEST])
    destination = concat(view_name, when(is_incomplete, "_quarantine").otherwise(""))
    output_columns = typed_df.drop("split").columns
    columns_by_table = {name: output_columns[:-1] for name in names.values()}
    columns_by_table |= {
        f"{name}_quarantine": output_columns for name in names.values()
    }
    folder = output_folder(spark, out_dir, "typed")
    tables = snapshots.publish_routed(typed_df, destination, columns_by_table, folder)

    def get_validation_results(split: str) -> DataFrame:
        accepted = tables[names[split]].selectExpr(
            ID, "true AS accepted", "CAST(array() AS array<string>) AS null_columns"
        )
        quarantined = tables[f"{names[split]}_quarantine"]
        return accepted.unionByName(
            quarantined.selectExpr(ID, "false AS accepted", "null_columns")
        )

    return union_splits(get_validation_results)


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split)


@accepts_version_names
def standardize_features(
    spark: SparkSession, data_dir: str, version: ModelVersion = V2_1
) -> DataFrame:
    """Standardize a version's numeric features in both splits using train statistics only."""
    df = labelled_features(spark, data_dir, version.view)
    scaler = Scaler.fit(_filter_split(df, TRAIN), version.features.numeric)
    return scaler.transform(df).select("split", ID, *version.features.numeric)


def one_hot_encode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """One-hot encode the categorical columns of both splits using the levels seen in train.

    ``n_unseen`` counts each row's unseen levels; with ``strict``, any unseen level fails the job.
    """
    df = clean_respondents(spark, data_dir)
    encoder = OneHotEncoder.fit(_filter_split(df, TRAIN), CATEGORICAL_FEATURES)
    return df.select(
        "split",
        ID,
        encoder.indicators(strict).alias(
            "indicators", metadata={"names": encoder.names}
        ),
        encoder.n_unseen().alias("n_unseen"),
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical levels that appear in the test split but not in train."""
    encoder = OneHotEncoder.fit(
        read_cleaned(spark, data_dir, TRAIN), CATEGORICAL_FEATURES
    )
    unseen_df = encoder.unseen_values(read_cleaned(spark, data_dir, TEST))
    return unseen_df.withColumnRenamed("value", "level")


@accepts_version_names
def preprocess_model_input(
    spark: SparkSession, data_dir: str, version: ModelVersion = V1_1
) -> DataFrame:
    """Build a version's feature vectors for both splits, fitting the preprocessor on train only.

    Feature names are stored in the metadata of ``features``. Unseen levels log a warning.
    """
    df = labelled_features(spark, data_dir, version.view)
    preprocessor = Preprocessor.fit(_filter_split(df, TRAIN), version.features)
    if (
        n_rows := _filter_split(df, TEST)
        .filter(preprocessor.encoder.n_unseen() > 0)
        .count()
    ):
        log.warning(
            "%d test rows have a level that train lacks; see unseen_levels", n_rows
        )
    vector = preprocessor.vector().alias(
        "features", metadata={"names": preprocessor.names}
    )
    return df.select("split", ID, vector, TARGET)


def respondent_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and median of each train respondent's ratings."""
    return read_cleaned(spark, data_dir, TRAIN).selectExpr(
        ID,
        f"{row_count(RATINGS)} AS n_ratings",
        f"{row_mean(RATINGS)} AS mean_rating",
        f"{row_median(RATINGS)} AS median_rating",
    )
