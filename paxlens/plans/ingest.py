"""Ingestion jobs: CSV loads, feed upserts and incremental scaler statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, trunc, when

from paxlens.functions.frames import union_with_label
from paxlens.operators.corrections import init_merged_table, upsert_feed
from paxlens.operators.preprocessing import Moments, Scaler
from paxlens.schema import FEED_TYPES, ID, RAW_TYPES, SPLITS, TRAIN, to_ddl
from paxlens.session import output_folder, create_local_frame, ensure_min_partitions
from paxlens.sources import files, snapshots
from paxlens.sources.csv_lines import parse_lines, read_lines
from paxlens.sources.tables import (
    read_features,
    read_feed,
    read_raw,
    table_digest,
    table_path,
)
from paxlens.streaming.feed import deduplicate_deliveries
from paxlens.streaming.monitors import response_features
from paxlens.versions import V2_1, ModelVersion, accepts_version_names


def load_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV files from ``data_dir`` into raw train and test tables; quarantine invalid lines."""
    return load_lines(read_lines(spark, data_dir), output_folder(spark, out_dir, "raw"))


def load_survey_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV lines from ``survey_lines`` into raw tables; quarantine invalid lines."""
    table = spark.read.parquet(table_path(spark, data_dir, "survey_lines"))
    lines = ensure_min_partitions(
        table.filter("line_no != 1").select("file_name", "line_no", "line_text")
    )
    return load_lines(lines, output_folder(spark, out_dir, "raw"))


def load_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse CSV lines into the ``train_raw`` and ``test_raw`` tables and return all valid rows.

    The split is the file name prefix before the first underscore. Valid lines from other splits
    go to ``other_raw``; invalid lines go to ``rejected_lines`` with their file, line number and
    rejection reason. Reruns overwrite the tables. ``out_dir`` can be used as the ``data_dir`` of
    any other job.
    """
    parsed_df = parse_lines(lines).withColumn(
        "split", substring_index("file_name", "_", 1)
    )
    is_rejected = col("reason").isNotNull()
    destination = (
        when(is_rejected, "rejected_lines")
        .when(col("split").isin(*SPLITS), concat("split", lit("_raw")))
        .otherwise("other_raw")
    )
    columns_by_table = {
        **{f"{split}_raw": list(RAW_TYPES) for split in SPLITS},
        "other_raw": ["split", *RAW_TYPES],
        "rejected_lines": [*lines.columns, "reason"],
    }
    output_df = parsed_df.withColumn("line_text", when(is_rejected, col("line_text")))
    tables = snapshots.publish_routed(output_df, destination, columns_by_table, out_dir)
    splits_df = union_with_label(
        {split: tables[f"{split}_raw"] for split in SPLITS}, "split"
    )
    return splits_df.unionByName(tables["other_raw"])


def upsert_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``train_merged``, a stored copy of the train split keyed by id.

    The latest response for an id replaces the entire row, and ``origin`` records whether the row
    was kept, updated or inserted. Responses with a null id go to ``responses_without_id``.
    Rerunning on an unchanged feed writes nothing.
    """
    folder = output_folder(spark, out_dir, "merged")
    location = f"{folder}/train_merged"
    feed_digest = table_digest(spark, data_dir, "survey_feed")
    if snapshots.read_commit_metadata(spark, location, "feed") == feed_digest:
        return snapshots.read(spark, location).select(*RAW_TYPES, "origin")
    feed = read_feed(spark, data_dir)
    _quarantine_deliveries(
        deduplicate_deliveries(feed.filter(col(ID).isNull())),
        f"{folder}/responses_without_id",
    )

    table_exists = bool(snapshots.current_paths(spark, location))
    if table_exists:
        target_df = snapshots.read(spark, location)
    else:
        target_df = init_merged_table(read_raw(spark, data_dir, TRAIN))
    merged_df = upsert_feed(target_df, feed)
    if merged_df is not target_df or not table_exists:
        target_df = snapshots.publish(merged_df, location, feed=feed_digest)
    return target_df.select(*RAW_TYPES, "origin")


def _quarantine_deliveries(deliveries: DataFrame, location: str) -> None:
    """Append deliveries to a quarantine table, skipping delivery ids it already contains."""
    spark = deliveries.sparkSession
    if not snapshots.current_paths(spark, location):
        snapshots.publish(deliveries, location)
        return
    new_deliveries = deliveries.join(
        snapshots.read(spark, location), "delivery_id", "left_anti"
    )
    if not new_deliveries.isEmpty():
        snapshots.publish(new_deliveries, location, append=True)


@accepts_version_names
def incremental_scaler_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: ModelVersion = V2_1,
) -> DataFrame:
    """Incrementally update the train split's scaler statistics with each month of the feed.

    Statistics are saved per arrival month and merged into running totals. Later runs recompute
    only the months with deliveries in new feed files, regardless of their age, and never rescan
    the train split. The job is idempotent, and an interrupted run resumes after the last saved
    month.
    """
    folder = output_folder(spark, out_dir, "scaler")
    features = version.features.numeric
    if not files.exists(spark, f"{folder}/train.json"):
        train_scaler = Scaler.fit(
            read_features(spark, data_dir, TRAIN, version.view), features
        )
        files.write_json(spark, f"{folder}/train.json", train_scaler.moments)
    _update_monthly_stats(
        spark, table_path(spark, data_dir, "survey_feed"), folder, version
    )

    scaler, rows = (
        Scaler.from_row(files.read_json(spark, f"{folder}/train.json"), features),
        [],
    )
    for month, stats in _read_monthly_stats(spark, folder).items():
        scaler = scaler.merge(Scaler.from_row(stats["moments"], features))
        rows += [
            (month, name, m.n, m.mean, m.std) for name, m in scaler.moments.items()
        ]
    files.write_json(spark, f"{folder}/current.json", scaler.moments)
    schema = "month_start date, feature string, n bigint, running_mean double, running_std double"
    return create_local_frame(spark, rows, schema)


def _read_monthly_stats(spark: SparkSession, folder: str) -> dict[dt.date, dict]:
    return {
        dt.date.fromisoformat(name[:10]): files.read_json(
            spark, f"{folder}/months/{name}"
        )
        for name in files.list_names(spark, f"{folder}/months")
        if name.endswith(".json")
    }


def _update_monthly_stats(
    spark: SparkSession, feed_path: str, folder: str, version: ModelVersion
) -> None:
    """Recompute and save statistics for each month with deliveries in new or modified files."""
    listing = files.list_file_stats(spark, feed_path)
    manifest_path = f"{folder}/files.json"
    manifest = (
        files.read_json(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else {}
    )
    new_files = [
        path for path, file_stats in listing.items() if manifest.get(path) != file_stats
    ]
    if not new_files:
        return
    reader = spark.read.schema(to_ddl(FEED_TYPES))
    feed_digest = files.digest(listing)
    month = trunc(col("received_at").cast("date"), "month").alias("month")
    feed = reader.parquet(feed_path)
    saved_stats = _read_monthly_stats(spark, folder)
    if saved_stats:
        affected_months = [
            m for (m,) in reader.parquet(*new_files).select(month).distinct().collect()
        ]
        predicates = (
            f"received_at >= TIMESTAMP_NTZ '{month_start}' "
            f"AND received_at < TIMESTAMP_NTZ '{month_start}' + INTERVAL 1 MONTH"
            for month_start in affected_months
            if saved_stats.get(month_start, {}).get("feed") != feed_digest
        )
        feed = feed.filter(" OR ".join(predicates) or "false")

    features = version.features.numeric
    deliveries = response_features(feed, version.view).select(
        "delivery_id", month, *features
    )
    # Duplicate deliveries match on every column, so distinct() deduplicates them.
    monthly_moments = (
        deliveries.distinct().groupBy("month").agg(*map(Moments.of, features))
    )
    for row in sorted(monthly_moments.collect()):
        stats = {"moments": Scaler.from_row(row, features).moments, "feed": feed_digest}
        files.write_json(spark, f"{folder}/months/{row.month}.json", stats)
    files.write_json(spark, manifest_path, listing, indent=None)
