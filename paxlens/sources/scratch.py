"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from paxlens.session import default_settings, shared_folder
from paxlens.sources import files

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files as soon as it completes."""
    return default_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


class ScratchDirectory:
    """A temporary directory of Parquet tables, scoped to a ``with`` block.

    Only files written by this instance are deleted. Any result needed after the block must be
    collected, written or checkpointed inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self._numbers = itertools.count()
        self._state: int | None = None

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        self._remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        return self._write(df)[1]

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Materialize the next iteration state, then delete the previous one it may depend on."""
        previous_id = self._state
        self._state, materialized_df = self._write(state_df)
        if previous_id is not None:
            self._remove(previous_id)
        return materialized_df

    def _write(self, df: DataFrame) -> tuple[int, DataFrame]:
        table_id = next(self._numbers)
        df.write.parquet(f"{self._folder}/{table_id}")
        return table_id, self._spark.read.schema(df.schema).parquet(
            f"{self._folder}/{table_id}"
        )

    def _remove(self, table_id: int | None = None) -> None:
        """Delete one scratch table, or the whole directory if ``table_id`` is None."""
        path = self._folder if table_id is None else f"{self._folder}/{table_id}"
        fs, resolved_path = files.resolve_path(self._spark, path)
        fs.delete(resolved_path, True)
