"""Small-file I/O on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Skip checksum sidecar files so that parameter files can be edited by hand.
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_stats(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Map the URI of each data file at or under ``path`` to its size and modification time."""
    fs, hadoop_path = resolve_path(spark, path)
    file_stats = {}
    entries = fs.listFiles(hadoop_path, True)
    root = hadoop_path.toString()
    while entries.hasNext():
        status = entries.next()
        uri = status.getPath().toString()
        if not re.search("/[._]", uri.removeprefix(root)):
            file_stats[uri] = [status.getLen(), status.getModificationTime()]
    return file_stats


def digest(content: Any) -> str:
    """Return the SHA-256 hex digest of ``content`` serialized as JSON with sorted keys."""
    return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    """Write JSON to a hidden temp file, then rename it so ``path`` is never partially written."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target = resolve_path(spark, path)
    temp_path = hadoop.Path(
        target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=indent).encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(target.toUri(), fs.getConf())
    file_context.rename(temp_path, target, options)
