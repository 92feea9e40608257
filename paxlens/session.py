"""SparkSession setup and cluster utilities shared by all jobs."""

from __future__ import annotations

import logging
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_SHARED_BYTES = 512 * 2**20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folder_lock = threading.Lock()
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "paxlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources are left to ``spark-submit``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_names:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Holds a global lock, so keep the block short."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared storage directory, using it as the checkpoint directory if none is set.

    On a cluster, ``spark.checkpoint.dir`` must point to storage that all executors can access.
    Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            folder = tempfile.mkdtemp(prefix="paxlens-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique directory path on shared storage."""
    folder = out_dir or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    logging.getLogger(__name__).info("output goes to %s", folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition an under-partitioned scan so that expensive per-row work uses every core.

    Inputs whose partition count exceeds half the default parallelism are returned unchanged.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores) if 2 * frame.rdd.getNumPartitions() <= cores else frame
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap per item: each thread needs its own copy of the job's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


class BroadcastValue(Generic[Item]):
    """Broadcast wrapper for a model, or for a summary whose size depends on the model.

    Capturing the value in a closure would embed it in the query plan, which Spark hashes
    repeatedly. Unlike a plain broadcast variable, it can hold instances of this package's classes.
    """

    def __init__(self, value: Item):
        pickled = cloudpickle.dumps(value)
        if len(pickled) > MAX_SHARED_BYTES:
            raise ValueError(
                f"{len(pickled):,} bytes are too many to send to every executor"
            )
        self._pickled = SparkSession.active().sparkContext.broadcast(pickled)

    @cached_property
    def value(self) -> Item:
        return pickle.loads(self._pickled.value)

    def release(self) -> None:
        """Destroy the broadcast variable. Call only when no query will use it again."""
        self._pickled.destroy()


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no Spark tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
