"""Streaming source for the response feed, and sinks that write streams to tables.

A stream's offsets and state are stored in ``<folder>/checkpoint`` and its output in
``<folder>/table``. Each call processes all available data and returns. Calling it again with the
same folder resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paxlens.functions.frames import get_latest_per_key
from paxlens.schema import FEED_TYPES, to_ddl
from paxlens.session import default_settings
from paxlens.sources import files, snapshots

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
MAX_BYTES_PER_BATCH = 256 * 2**30
# Compact a keyed table into a single snapshot once it reaches this many snapshots.
MAX_SNAPSHOTS = 16

# Keep state on disk in RocksDB, with changelog checkpointing. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory as a stream with the feed schema."""
    if not files.is_folder(spark, path):
        # The file source requires a directory or glob, so use a glob matching only this file.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(to_ddl(FEED_TYPES))
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


def deduplicate_deliveries(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses by ``delivery_id``.

    Duplicates can arrive arbitrarily late, so no watermark is used. The state holds one key per
    delivery, distributed evenly across the executors' disks.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["delivery_id"], return_index=True)[1])

    if responses_df.isStreaming:
        # Streams have no built-in map-side deduplication, so a burst of duplicates would all be
        # shuffled to one task.
        responses_df = responses_df.mapInArrow(deduplicate_batches, responses_df.schema)
    return responses_df.dropDuplicates(["delivery_id"])


def append_rows(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append the stream to a Parquet table. The sink's metadata log ensures exactly-once output."""
    spark = stream_df.sparkSession
    table = f"{folder}/table"
    _process_available(
        spark, stream_df.writeStream.format("parquet").option("path", table), folder
    )
    return spark.read.schema(stream_df.schema).parquet(table)


def write_summary(summary_df: DataFrame, folder: str) -> DataFrame:
    """Write a small streaming aggregate in complete mode, so late rows update the result."""

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        snapshots.publish(batch_df, f"{folder}/table")

    writer = summary_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
    _process_available(summary_df.sparkSession, writer, folder)
    return _stored(summary_df, folder)


def upsert_latest(
    stream_df: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    key: str,
    revision: Sequence[str],
    folder: str,
) -> DataFrame:
    """Upsert into a keyed table. Per-batch cost scales with the batch size, not the table size.

    ``prepare`` transforms a batch's highest-``revision`` row for each ``key`` into a table row.
    Older revisions never overwrite newer ones, so replaying a batch after a failure is idempotent.
    """
    spark = stream_df.sparkSession
    table = f"{folder}/table"

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        snapshots.upsert(
            prepare(get_latest_per_key(batch_df, key, revision)), table, key, revision
        )
        if len(snapshots.current_paths(spark, table)) >= MAX_SNAPSHOTS:
            snapshots.publish(snapshots.read(spark, table), table)

    _process_available(spark, stream_df.writeStream.foreachBatch(upsert_batch), folder)
    return _stored(prepare(stream_df), folder)


def _stored(stream_df: DataFrame, folder: str) -> DataFrame:
    """Read the stream's output table, or return an empty DataFrame if no batch was written."""
    try:
        return snapshots.read(stream_df.sparkSession, f"{folder}/table")
    except FileNotFoundError:
        return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def _process_available(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Run the streaming query until all available data is processed."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    # The query copies the session settings when it starts.
    with default_settings(spark, STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()
