"""Upserts of new and corrected responses into a table with one row per respondent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, when

from paxlens.functions.frames import get_latest_per_key
from paxlens.schema import FEED_TYPES, ID, RAW_TYPES
from paxlens.session import checkpoint

# Revisions are ordered by submission time (nulls first), then by delivery. The latest is kept.
REVISION_COLUMNS = ("submitted_at", "delivery_id")
# Maximum number of response ids to broadcast, about 200 MB as a hash table.
MAX_BROADCAST_IDS = 4_000_000


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each id, dropping duplicates and rows with a null id."""
    return get_latest_per_key(responses, ID, REVISION_COLUMNS)


def init_merged_table(raw_df: DataFrame) -> DataFrame:
    """Initialize a merged table from raw rows, with origin ``kept`` and a null (oldest) revision."""
    null_revision_cols = (
        lit(None).cast(FEED_TYPES[name]).alias(name) for name in REVISION_COLUMNS
    )
    return raw_df.select(*RAW_TYPES, lit("kept").alias("origin"), *null_revision_cols)


def upsert_feed(target_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert whole rows into the merged table ``target_df`` wherever the feed is newer.

    The target stores each row's revision, so the upsert is idempotent and feeds may arrive in any
    order. A small feed does not shuffle the target, and if it changes nothing, ``target_df`` itself
    is returned. A large feed requires one full outer join.
    """
    latest = checkpoint(
        get_latest_responses(feed).select(*RAW_TYPES, *REVISION_COLUMNS)
    )
    if latest.count() > MAX_BROADCAST_IDS:
        joined_df = _join_new_and_old(latest, target_df, "full")
        merged_row = when(_is_newer(), _build_upserted_row()).otherwise(col("old"))
        return joined_df.select(merged_row.alias("row")).select("row.*")

    matched_df = target_df.select(ID, "origin", *REVISION_COLUMNS).join(
        broadcast(latest.select(ID)), ID, "semi"
    )
    changes_df = checkpoint(
        _join_new_and_old(latest, matched_df, "left")
        .filter(_is_newer())
        .select(_build_upserted_row())
    )
    if changes_df.isEmpty():
        return target_df
    unchanged_df = target_df.join(broadcast(changes_df.select(f"row.{ID}")), ID, "anti")
    return unchanged_df.unionByName(changes_df.select("row.*"))


def _join_new_and_old(latest: DataFrame, target_df: DataFrame, how: str) -> DataFrame:
    new = struct("*").alias("new")
    old = struct("*").alias("old")
    return latest.select(ID, new).join(target_df.select(ID, old), ID, how)


def _is_newer() -> Column:
    new, old = (
        struct(*(f"{side}.{name}" for name in REVISION_COLUMNS))
        for side in ("new", "old")
    )
    return col("old").isNull() | (new > old)


def _build_upserted_row() -> Column:
    origin = when(col("old.origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    data_cols, revision_cols = (
        [f"new.{name}" for name in names] for names in (RAW_TYPES, REVISION_COLUMNS)
    )
    return struct(*data_cols, origin.alias("origin"), *revision_cols).alias("row")
