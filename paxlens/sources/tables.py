"""Access to the input tables in a data directory, as raw data or as cleaned and feature views."""

from __future__ import annotations

import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paxlens.functions.columns import global_row_number
from paxlens.functions.frames import require_columns, union_with_label
from paxlens.models.ensemble import MAX_TREES, TreeEnsemble
from paxlens.operators.views import clean, feature_view
from paxlens.schema import FEED_TYPES, ID, RAW_TYPES, SPLITS, TREE_TYPES, to_ddl
from paxlens.session import create_local_frame
from paxlens.sources import files, snapshots
from paxlens.sources.artifacts import ModelStore
from paxlens.versions import ModelVersion

# Categorical levels included in a saved model's inputs even if no tree splits on them.
SAVED_LEVELS = {"class": ("Business", "Eco", "Eco Plus")}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's published path, falling back to the file or directory ``<name>.parquet``."""
    published_paths = snapshots.current_paths(spark, f"{data_dir}/{name}")
    if len(published_paths) > 1:
        raise ValueError(
            f"{data_dir}/{name} has been appended to; publish it whole to read it"
        )
    path = published_paths[0] if published_paths else f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return path


def table_digest(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a digest that changes whenever a table file is added, removed or rewritten."""
    return files.digest(files.list_file_stats(spark, table_path(spark, data_dir, name)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory without transforming it."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the 24 raw columns of a split."""
    raw_df = read_table(spark, data_dir, f"{split}_raw")
    require_columns(raw_df, RAW_TYPES)
    return raw_df.selectExpr(*RAW_TYPES)


def read_cleaned(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the cleaned view of a split."""
    return clean(read_raw(spark, data_dir, split))


def read_features(
    spark: SparkSession, data_dir: str, split: str, view: int
) -> DataFrame:
    """Read a feature view of a split, with ``id`` as the first column to identify rows."""
    return feature_view(read_cleaned(spark, data_dir, split), view, carry=[ID])


def union_splits(build_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union ``build_df("train")`` and ``build_df("test")``, adding a leading ``split`` column."""
    return union_with_label({split: build_df(split) for split in SPLITS}, "split")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all response feed deliveries to date, including duplicates."""
    return spark.read.schema(to_ddl(FEED_TYPES)).parquet(
        table_path(spark, data_dir, "survey_feed")
    )


def _read_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(to_ddl(TREE_TYPES)).parquet(
        table_path(spark, data_dir, "model_trees")
    )


def read_saved_model(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion,
    model_dir: str | None = None,
) -> TreeEnsemble:
    """Load a version's active model from ``model_trees``, or a trained one from ``model_dir``."""
    if model_dir is not None:
        return ModelStore(spark, model_dir, version).load_model().unscaled()
    trees_df = _read_model_trees(spark, data_dir).filter(
        col("model_version") == version.name
    )
    trees = (
        trees_df.select("tree_no", "nodes").limit(MAX_TREES + 1).toArrow().to_pylist()
    )
    if not trees:
        raise FileNotFoundError(f"{data_dir} has no saved model {version.name}")
    used_features = {node["feature"] or "" for tree in trees for node in tree["nodes"]}
    levels = {}
    for column in version.features.categorical:
        used_levels = (
            name[len(column) + 2 : -1]
            for name in used_features
            if name.startswith(f"{column} (")
        )
        levels[column] = sorted({*SAVED_LEVELS.get(column, ()), *used_levels})
    return TreeEnsemble.from_records(version.features.inputs(levels), trees)


def write_saved_model(
    spark: SparkSession, data_dir: str, version: ModelVersion, model: TreeEnsemble
) -> DataFrame:
    """Publish ``model`` to ``model_trees`` as the given version, preserving all other versions."""
    records = [
        (0, version.name, tree["tree_no"], tree["nodes"]) for tree in model.to_records()
    ]
    trees_df = create_local_frame(spark, records, to_ddl(TREE_TYPES))
    with contextlib.suppress(FileNotFoundError):
        other_versions_df = _read_model_trees(spark, data_dir).filter(
            col("model_version") != version.name
        )
        trees_df = trees_df.unionByName(other_versions_df)
    numbered_df = trees_df.withColumn(
        "tree_id", global_row_number("model_version", "tree_no").cast("bigint")
    )
    return snapshots.publish(numbered_df, f"{data_dir}/model_trees")
