"""Snapshot-based result tables that are replaced atomically on a rerun.

A table is a directory of numbered Parquet snapshots. A snapshot becomes visible once its commit
file exists, and readers use the latest one. A job that fails midway therefore leaves the old table
intact, and a job can read the table it is replacing. This module never deletes data:
``superseded_paths`` lists the directories that the table's owner can safely remove. Each table
supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paxlens.functions.frames import get_latest_per_key
from paxlens.session import run_concurrently, default_settings
from paxlens.sources import files

COMMIT_FILE = "_commit.json"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_SNAPSHOT_NAME = re.compile(r"snapshot-(\d+)")


def _snapshot_paths(spark: SparkSession, table: str) -> list[str]:
    """List all snapshot paths, committed or not, oldest first, followed by the next unused path."""
    matches = map(_SNAPSHOT_NAME.fullmatch, files.list_names(spark, table))
    numbers = sorted(int(match[1]) for match in matches if match)
    return [
        f"{table}/snapshot-{number:06d}"
        for number in (*numbers, max(numbers, default=0) + 1)
    ]


def _commit(
    frame: DataFrame, snapshot_path: str, append: bool = False, data: str = "", **notes
) -> DataFrame:
    """Commit a snapshot. ``data`` is the relative path to its files if stored elsewhere."""
    spark, schema = frame.sparkSession, frame.schema
    commit = {"append": append, "data": data, "schema": schema.jsonValue(), **notes}
    files.write_json(spark, f"{snapshot_path}/{COMMIT_FILE}", commit)
    return spark.read.schema(schema).parquet(snapshot_path + data)


def publish(
    frame: DataFrame, table: str, *, append: bool = False, **notes
) -> DataFrame:
    """Overwrite or append to ``table`` with ``frame`` and return the newly written rows.

    ``notes`` are committed with the rows as commit metadata.
    """
    snapshot_path = _snapshot_paths(frame.sparkSession, table)[-1]
    frame.write.parquet(snapshot_path)
    return _commit(frame, snapshot_path, append, **notes)


def upsert(
    updates_df: DataFrame, table: str, key: str, revision: Sequence[str]
) -> None:
    """Upsert rows, one per ``key``. Cost scales with the number of updates, not the table size.

    Rows are merged on read: ``read`` returns the row with the highest ``revision`` for each key.
    """
    publish(updates_df, table, append=True, key=key, revision=list(revision))


def publish_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each under its name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    published = run_concurrently(
        spark, lambda name: publish(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, published))


def publish_routed(
    frame: DataFrame,
    destination: Column,
    columns: Mapping[str, Sequence[str]],
    folder: str,
) -> dict[str, DataFrame]:
    """Route each row to the table in ``folder`` named by ``destination``, in a single pass.

    ``columns`` lists each table's columns. No table is replaced until all rows are written.
    """
    spark = frame.sparkSession
    batch_dir = f"routed/{uuid.uuid4().hex}"
    # Keep one file writer open per table so tasks can stream rows without sorting them first.
    with default_settings(spark, {OPEN_FILES_SETTING: str(len(columns) + 1)}):
        frame.withColumn("to", destination).write.partitionBy("to").parquet(
            f"{folder}/{batch_dir}"
        )

    def publish_partition(name: str) -> DataFrame:
        table_df = frame.select(*columns[name])
        table = f"{folder}/{name}"
        if not files.exists(spark, f"{folder}/{batch_dir}/to={name}"):
            return publish(table_df.filter(lit(False)), table)
        return _commit(
            table_df,
            _snapshot_paths(spark, table)[-1],
            data=f"/../../{batch_dir}/to={name}",
        )

    return dict(zip(columns, run_concurrently(spark, publish_partition, columns)))


def _current_commits(spark: SparkSession, table: str) -> dict[str, dict]:
    """Return the commits back to the latest full snapshot, newest first, keyed by data path."""
    commits = {}
    for snapshot_path in reversed(_snapshot_paths(spark, table)[:-1]):
        try:
            commit = files.read_json(spark, f"{snapshot_path}/{COMMIT_FILE}")
        except FileNotFoundError:
            continue
        commits[snapshot_path + commit["data"]] = commit
        if not commit["append"]:
            break
    return commits


def current_paths(spark: SparkSession, table: str) -> list[str]:
    """List the current Parquet directories of ``table``; empty if it was never published."""
    return list(_current_commits(spark, table))


def read(spark: SparkSession, table: str) -> DataFrame:
    """Read the current rows of a published table."""
    commits = _current_commits(spark, table)
    if not commits:
        raise FileNotFoundError(f"no table has been published at {table}")
    latest_commit = next(iter(commits.values()))
    df = spark.read.schema(StructType.fromJson(latest_commit["schema"])).parquet(
        *commits
    )
    if "key" in latest_commit and len(commits) > 1:
        return get_latest_per_key(df, latest_commit["key"], latest_commit["revision"])
    return df


def read_commit_metadata(spark: SparkSession, table: str, name: str):
    """Return the metadata value ``name`` from the latest commit of ``table``, or None."""
    return next(iter(_current_commits(spark, table).values()), {}).get(name)


def superseded_paths(spark: SparkSession, table: str) -> list[str]:
    """List the snapshot directories no longer needed by the current table or an active writer."""
    oldest_in_use = min(current_paths(spark, table), default="")
    older_paths = (
        path for path in _snapshot_paths(spark, table) if path < oldest_in_use
    )
    return [path for path in older_paths if not oldest_in_use.startswith(path)]
