"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated before comparison, then bucketed by the pigeonhole principle
(Manku et al., 2007), which has no false negatives: when split into ``radius + m`` blocks, two
fingerprints within the radius match on at least ``m`` blocks. Tasks compare their buckets and emit
a spanning forest instead of all pairs. An oversized bucket, such as a large near-duplicate cluster,
is split the same way on its remaining bits down to a few tiles, whose pairs go to different tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from paxlens.functions.frames import union_all
from paxlens.llm import skew
from paxlens.llm.batches import values_of
from paxlens.llm.bit_planes import BITS, unpack_bits, find_pairs_within_radius
from paxlens.llm.components import merge_roots, with_connected_components
from paxlens.llm.text import document_key, to_keyed_rows, text_or_empty
from paxlens.session import checkpoint, create_local_frame
from paxlens.sources.scratch import ScratchDirectory

HASH_SEED = 42
SHINGLES_PER_BATCH = 65_536
FINGERPRINTS_PER_TILE = 2_048
TILES_PER_BUCKET = 16


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint by strict bitwise majority over the shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and those with no words hash to 0.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(value, shingle_words) for value in values_of(texts)),
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    seeds = itertools.repeat(HASH_SEED)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, seeds), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.int32
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def with_fingerprint_components(df: DataFrame, radius: int = 3) -> DataFrame:
    """Label each (``doc_id``, ``fingerprint``) row with the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``df`` is read twice.
    """
    if not 0 <= radius < BITS // 2:
        raise ValueError(
            f"the radius must lie between 0 and {BITS // 2 - 1}, not {radius}"
        )
    salted = skew.with_salt(df.withColumnRenamed("fingerprint", "node"), "doc_id")
    nodes = checkpoint(
        salted.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), skew.salt_bitmask()
        )
    )
    with ScratchDirectory(df.sparkSession) as scratch:
        links = _build_links(_find_candidate_buckets(nodes, radius, scratch), radius)
        labelled = with_connected_components(nodes, links).drop("first_id")
    return skew.salted_join(salted, labelled, "node").withColumnRenamed(
        "node", "fingerprint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` per row, including duplicates.

    Null and empty texts have fingerprint 0 and are linked normally. Rows with null ids are linked
    too, but a component with only null ids has a null ``component_id``. Other columns are ignored.
    """
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _cluster_documents(docs, shingle_words, radius).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    Rows sharing that id and a fingerprint are deduplicated. A group with only null ids keeps one
    row per fingerprint. Null and empty texts form one group.
    """
    groups = _cluster_documents(docs, shingle_words, radius)
    # Match the key types exactly so the window below reuses the join's shuffle of the texts.
    non_null_hash = coalesce(F.min("text_hash"), lit(0))
    canonical_keys = (
        groups.filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("doc_id", "fingerprint")
        .agg(non_null_hash.alias("text_hash"))
        .select(struct("doc_id", "text_hash").alias("document"))
    )
    canonical_docs = to_keyed_rows(docs).join(canonical_keys, "document", "left_semi")
    dedup_window = Window.partitionBy("document").orderBy(
        to_json(col("row").dropFields("text"))
    )
    return (
        canonical_docs.withColumn("n", row_number().over(dedup_window))
        .filter("n = 1")
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    hashed = docs.select(
        document_key(), simhash(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return with_fingerprint_components(
        checkpoint(hashed.select("document.*", "fingerprint")), radius
    )


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within ``radius`` match under at least one.

    Larger inputs get more and wider masks, so a bucket of unrelated fingerprints fits in a tile.
    """
    for n_matching in (1, 2, 3):
        n_blocks = radius + n_matching
        if n_fingerprints <= FINGERPRINTS_PER_TILE << BITS * n_matching // n_blocks:
            break
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    return _to_signed_int64(
        sum(subset) for subset in itertools.combinations(blocks, n_matching)
    )


def refine_mask(mask: int, radius: int) -> list[int]:
    """Return wider masks that together cover all pairs within ``radius`` matching under ``mask``."""
    free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    n_blocks = radius + 1
    return _to_signed_int64(
        mask % 2**BITS | sum(free_bits[offset::n_blocks]) for offset in range(n_blocks)
    )


def _to_signed_int64(masks: Iterable[int]) -> list[int]:
    return np.fromiter(masks, np.uint64).astype(np.int64).tolist()


def _find_candidate_buckets(
    nodes: DataFrame, radius: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per ``node`` and non-singleton ``bucket``, with the bucket's ``size``.

    Only masks are collected and broadcast. Their count is bounded by the radius, not the data size.
    """
    masks = lit(build_bucket_masks(nodes.count(), radius)).cast("array<bigint>")
    bucket = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    # With fewer unmasked bits, a split would add more row copies than it saves comparisons.
    min_free_bits = (radius + 1) * ((radius + 1).bit_length() + 1)
    is_oversized = col("size") > TILES_PER_BUCKET * FINGERPRINTS_PER_TILE
    should_split = is_oversized & (BITS - bit_count("mask") >= min_free_bits)
    members = nodes.select("node", explode(masks).alias("mask"))
    final_buckets = []
    while True:
        members_with_size = skew.with_group_aggregates(
            members.withColumn("bucket", bucket),
            "bucket",
            count("*").alias("size"),
            spread_by="node",
            having=col("size") > 1,
        )
        candidates = scratch.store(members_with_size)
        final_buckets.append(candidates.filter(~should_split))
        oversized = candidates.filter(should_split).select(
            "node", col("mask").alias("coarse")
        )
        coarse_masks = [
            row.coarse for row in oversized.select("coarse").distinct().collect()
        ]
        if not coarse_masks:
            return union_all(final_buckets)
        mask_pairs = (
            (mask, refined)
            for mask in coarse_masks
            for refined in refine_mask(mask, radius)
        )
        refinements = create_local_frame(
            nodes.sparkSession, mask_pairs, "coarse bigint, mask bigint"
        )
        members = oversized.join(broadcast(refinements), "coarse").drop("coarse")


def _build_links(candidates: DataFrame, radius: int) -> DataFrame:
    """Return ``node``-to-``parent`` links with the same connectivity as all pairs within ``radius``."""
    # A comparison group is a whole bucket, or a pair of tiles from a larger bucket.
    n_tiles = ceil(col("size") / FINGERPRINTS_PER_TILE)
    tile = pmod(xxhash64("node"), n_tiles)
    tile_offsets = explode(sequence(lit(1), greatest(n_tiles - 1, lit(1))))
    other_tile = (tile + col("step")) % n_tiles
    group = xxhash64(
        "bucket", least(tile, other_tile), greatest(tile, other_tile)
    ).alias("group")
    members = candidates.withColumn("step", tile_offsets).select(group, "node")

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups, fingerprints in _rebatch_by_group(batches):
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for i, j in find_pairs_within_radius(
                fingerprints, groups.searchsorted(groups, "right"), radius
            ):
                roots = merge_roots(roots, node_indices[i], node_indices[j])
            has_parent = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
            )

    partitioned = members.repartition("group").sortWithinPartitions("group", "node")
    return partitioned.mapInArrow(build_spanning_forest, "node bigint, parent bigint")


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (group, fingerprint) rows so that no group spans multiple batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            pending, [pending[0].searchsorted(pending[0, -1])]
        )
        if complete.size:
            yield complete
    if pending.size:
        yield pending
