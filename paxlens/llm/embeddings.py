"""Near-duplicate detection by cosine similarity, using an inverted multi-index.

Exact duplicates are collapsed first. Each distinct vector is then assigned to a cell and probes its
nearest cells. Between two cells only the lower one probes the higher, so each pair is compared once
and links can be counted without materializing them. Each block of the grid is a *shard*, and a
query vector is sent once per shard it probes. Large shards are split into tiles along both the
member and query sides to bound task size. Tiles are processed in sequential *waves* to bound disk
usage regardless of how many shards a query probes.

A cluster of near duplicates large enough to fill a tile is handled separately as a clique. Its
members are compared with other vectors as usual but not with each other, so the cost is linear in
the clique size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from paxlens.functions.frames import union_all
from paxlens.llm import skew
from paxlens.llm.cliques import NO_CLIQUE, Cliques
from paxlens.llm.components import merge_block, with_connected_components
from paxlens.llm.multi_index import ROWS_PER_BLOCK, MultiIndex, normalize_vectors
from paxlens.operators.sampling import sample_exactly
from paxlens.session import BroadcastValue, checkpoint
from paxlens.sources.scratch import ScratchDirectory, eager_shuffle_cleanup

VECTORS_PER_CELL = 16
SAMPLE_ROWS_PER_CENTRE = 8
# Approximate size limit for a tile's member vectors, and separately for its query vectors.
TILE_BYTES = 8 * 2**20
# The upper limit keeps the shard table small; larger shards are split into more tiles instead.
MIN_SHARDS_PER_SIDE = 4
MAX_SHARDS_PER_SIDE = 1_024
MAX_BROADCAST_TILINGS = 1_100_000
# Approximate shuffle size per wave, as a multiple of the number of distinct vectors.
COPIES_PER_WAVE = 2


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.97,
    sample_size: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in
    its connected component), ``kept`` (whether that is the row's own id) and the measured
    ``index_recall``. The index is fitted on at most ``sample_size`` vectors, but every vector is
    indexed and queried. Each link is verified by its double-precision cosine or by its clique's
    angle, so false negatives are possible but false positives are not.

    Vectors that are null, empty or zero, or that contain null or non-finite values, have no links.
    Vectors of different dimensions never link. Duplicate rows link to each other. A row with a null
    id can link but never supplies the component id. Other columns are ignored, and empty input
    gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "the threshold and the target recall must lie above 0 and not above 1"
        )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    digest = struct(
        *(xxhash64(lit(field), "embedding").alias(field) for field in ("a", "b"))
    )
    salted = skew.with_salt(
        vectors.select(
            col("vec_id").cast("bigint"),
            "embedding",
            when(is_valid, digest).alias("digest"),
        ),
        "vec_id",
    )
    distinct = (
        salted.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("weight"),
            skew.salt_bitmask(),
        )
    )
    spark = vectors.sparkSession
    with ScratchDirectory(spark) as scratch, eager_shuffle_cleanup(spark):
        nodes = scratch.advance(
            distinct.withColumn("node", monotonically_increasing_id())
        )
        n_nodes = nodes.count()
        sample = (
            _sample_unit_vectors(nodes, sample_size, seed) if n_nodes else np.eye(1, 2)
        )
        tile_rows = max(1, TILE_BYTES // sample[0].nbytes)
        samples_per_tile = max(
            SAMPLE_ROWS_PER_CENTRE, tile_rows * len(sample) // max(1, n_nodes)
        )
        cliques = Cliques.fit(sample, threshold, samples_per_tile)
        index = _fit_index(
            cliques.thinned(sample), n_nodes, threshold, target_recall, seed
        )
        index_bc = BroadcastValue(index)
        shards_per_side = _shards_per_side(n_nodes, tile_rows)
        indexed = scratch.advance(
            _assign_to_index(nodes, index_bc, BroadcastValue(cliques), shards_per_side)
        )
        waves = _build_tile_waves(
            indexed, scratch.store(_plan_tilings(indexed, tile_rows)), n_nodes
        )
        link_dfs = [_verified(wave, index_bc, threshold) for wave in waves]
        if len(cliques.centres):
            link_dfs.append(_link_within_cliques(indexed))
        links = union_all([scratch.store(df) for df in link_dfs])
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        vertices = indexed.select("node", "digest", "first_id", "weight", "lanes")
        labelled = with_connected_components(vertices, links.filter("node != parent"))
        components = checkpoint(labelled.join(link_counts, "node", "left"))

    valid_rows = skew.salted_join(
        salted.drop("embedding"), components, "digest"
    ).selectExpr(
        "vec_id", "weight - 1 + coalesce(n_links, 0) AS n_links", "component_id"
    )
    invalid_rows = salted.filter("digest IS NULL").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return valid_rows.union(invalid_rows).withColumns(
        {"kept": is_canonical, "index_recall": lit(index.recall)}
    )


def _sample_unit_vectors(nodes: DataFrame, size: int, seed: int) -> np.ndarray:
    """Sample up to ``size`` unit vectors, truncated or padded to the most common dimension."""
    sampled_nodes = sample_exactly(
        nodes.select("digest", "embedding"), size, seed, key="digest"
    )
    sample = sampled_nodes.toArrow()["embedding"]
    modal_dim = pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    return normalize_vectors(sample, max(2, modal_dim))


def _fit_index(
    sample: np.ndarray, n_nodes: int, threshold: float, recall: float, seed: int
) -> MultiIndex:
    k = min(
        math.isqrt(n_nodes // VECTORS_PER_CELL), len(sample) // SAMPLE_ROWS_PER_CENTRE
    )
    return MultiIndex.fit(sample, max(1, k), threshold, recall, seed)


def _shards_per_side(n_nodes: int, tile_rows: int) -> int:
    """Choose a power of two, within limits, so the average shard fills at most half a tile."""
    per_side = MIN_SHARDS_PER_SIDE
    while per_side < MAX_SHARDS_PER_SIDE and 2 * n_nodes > per_side**2 * tile_rows:
        per_side *= 2
    return per_side


def _assign_to_index(
    nodes: DataFrame,
    index: BroadcastValue[MultiIndex],
    cliques: BroadcastValue[Cliques],
    shards_per_side: int,
) -> DataFrame:
    """Add each node's ``clique``, ``cell``, search radius (``reach``) and ``shards`` to probe.

    Only the node's home shard and higher-numbered shards are listed.
    """

    def assign_block(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_vectors(vectors, index.value.width)
        probes = index.value.probes(unit_vectors)
        shards = index.value.blocks(probes, shards_per_side)
        sorted_shards = np.sort(shards, axis=1)
        should_probe = (sorted_shards >= shards[:, :1]) & (
            np.diff(sorted_shards, prepend=-1) > 0
        )
        offsets = np.append(0, should_probe.sum(axis=1).cumsum())
        shard_lists = pa.ListArray.from_arrays(offsets, sorted_shards[should_probe])
        has_index_dim = pc.list_value_length(vectors).to_numpy() == index.value.width
        clique_ids = np.where(
            has_index_dim, cliques.value.numbers(unit_vectors), NO_CLIQUE
        )
        fields = (
            clique_ids,
            probes[:, 0],
            index.value.reach(unit_vectors, probes[:, -1]),
            shard_lists,
        )
        return pa.StructArray.from_arrays(fields, ["clique", "cell", "reach", "shards"])

    @arrow_udf(
        "struct<clique: bigint, cell: bigint, reach: double, shards: array<bigint>>"
    )
    def assign_udf(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), ROWS_PER_BLOCK)
        return pa.concat_arrays(
            [assign_block(vectors.slice(start, ROWS_PER_BLOCK)) for start in starts]
        )

    return nodes.withColumn("search", assign_udf("embedding")).select(
        *nodes.columns, "search.*"
    )


def _explode_shard_probes(indexed: DataFrame) -> DataFrame:
    """Explode to one row per node and probed ``shard``; ``is_home`` flags the node's own shard."""
    probes = indexed.select("*", posexplode("shards").alias("place", "shard"))
    return probes.withColumn("is_home", col("place") == 0)


def _plan_tilings(indexed: DataFrame, tile_rows: int) -> DataFrame:
    """Compute the tile grid and shuffle row count for each ``shard`` and ``part``.

    A part holds the shard's members from a single clique, or those in no clique. ``across`` is the
    number of tiles on the member side and ``down`` is the number on the query side.
    """
    parts = _explode_shard_probes(indexed).groupBy("shard", col("clique").alias("part"))
    counts = parts.agg(
        count_if("is_home").alias("members"), count("*").alias("visitors")
    )
    n_same_clique = when(col("part") != NO_CLIQUE, col("visitors")).otherwise(0)
    n_queries = F.sum("visitors").over(Window.partitionBy("shard")) - n_same_clique
    across = ceil(col("members") / tile_rows)
    down = ceil(n_queries / tile_rows)
    n_rows = (col("members") * down + n_queries * across).alias("n_rows")
    tilings = counts.select(
        "shard", "part", across.alias("across"), down.alias("down"), n_rows
    )
    return tilings.filter("across > 0 AND down > 0")


def _build_tile_waves(
    indexed: DataFrame, tilings: DataFrame, n_nodes: int
) -> list[DataFrame]:
    """Cross each part's query and member blocks into tiles, then split the tiles into waves."""
    n_tilings, n_rows = tilings.agg(count("*"), F.sum("n_rows")).first()
    across = col("across")
    down = col("down")
    node_hash = xxhash64("node")
    row_start = pmod(node_hash, down) * across
    in_part = col("clique") == col("part")
    is_query = ~in_part | (col("part") == NO_CLIQUE)
    is_member = in_part & col("is_home")
    query_tiles = when(is_query, sequence(row_start, row_start + across - 1))
    member_tiles = when(
        is_member, sequence(pmod(node_hash, across), down * across - 1, across)
    )
    roles = posexplode(array(query_tiles, member_tiles)).alias("role", "tiles")
    tiles = (
        _explode_shard_probes(indexed)
        .join(
            broadcast(tilings) if n_tilings <= MAX_BROADCAST_TILINGS else tilings,
            "shard",
        )
        .select("*", roles)
        .select(
            *(
                "shard",
                "part",
                "node",
                "weight",
                "embedding",
                "cell",
                "reach",
                "is_home",
            ),
            (col("role") == 1).alias("is_member"),
            explode("tiles").alias("tile"),
        )
    )
    n_waves = math.ceil(n_rows / (COPIES_PER_WAVE * n_nodes)) if n_rows else 1
    wave_id = (col("shard") + col("tile")) % n_waves
    return [tiles.filter(wave_id == i) for i in range(n_waves)]


def _link_within_cliques(indexed: DataFrame) -> DataFrame:
    """Link each clique member to the clique's smallest node and count the other members' rows."""
    members = indexed.filter(col("clique") != NO_CLIQUE).select(
        "clique", "node", "weight"
    )
    aggregates = F.min("node").alias("parent"), F.sum("weight").alias("clique_weight")
    with_totals = skew.with_group_aggregates(
        members, "clique", *aggregates, spread_by="node"
    )
    return with_totals.selectExpr("node", "parent", "clique_weight - weight AS n_links")


def _verified(
    tiles: DataFrame, index: BroadcastValue[MultiIndex], threshold: float
) -> DataFrame:
    """Verify candidate pairs; return each linked node's link count and component root per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        node_ids, local_ids = np.unique(tile["node"].to_numpy(), return_inverse=True)
        weights = tile["weight"].to_numpy()
        roots = np.arange(len(node_ids))
        n_links = np.zeros(len(node_ids), np.int64)
        for query_rows, member_rows, is_link in _find_tile_links(
            tile, index.value, threshold
        ):
            n_links[local_ids[query_rows]] += is_link @ weights[member_rows]
            n_links[local_ids[member_rows]] += weights[query_rows] @ is_link
            roots = merge_block(
                roots, local_ids[query_rows], local_ids[member_rows], is_link
            )
        links = pa.table(
            {"node": node_ids, "parent": node_ids[roots], "n_links": n_links}
        )
        return links.filter(n_links > 0)

    schema = "node bigint, parent bigint, n_links bigint"
    return tiles.groupBy("shard", "part", "tile").applyInArrow(verify_tile, schema)


def _find_tile_links(
    tile: pa.Table, index: MultiIndex, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (query row indices, member row indices, link mask) for each probed cell."""
    nodes, cells, radii, is_home, is_member = (
        tile[name].to_numpy()
        for name in ("node", "cell", "reach", "is_home", "is_member")
    )
    unit_vectors = normalize_vectors(tile["embedding"])
    dims = pc.list_value_length(tile["embedding"]).to_numpy()
    query_rows = np.flatnonzero(~is_member)
    member_rows = np.flatnonzero(is_member)
    member_rows = member_rows[cells[member_rows].argsort()]
    occupied_cells, cell_offsets = np.unique(cells[member_rows], return_index=True)
    query_vectors = normalize_vectors(tile["embedding"].take(query_rows), index.width)
    queries_by_cell = (
        query_rows[idx]
        for idx in index.visitors(query_vectors, radii[query_rows], occupied_cells)
    )
    for cell, members, queries in zip(
        occupied_cells, np.split(member_rows, cell_offsets[1:]), queries_by_cell
    ):
        eligible_queries = queries[~is_home[queries] | (cells[queries] <= cell)]
        for start in range(0, len(eligible_queries), ROWS_PER_BLOCK):
            batch = eligible_queries[start : start + ROWS_PER_BLOCK]
            if (
                is_link := unit_vectors[batch] @ unit_vectors[members].T >= threshold
            ).any():
                is_link &= (cells[batch, None] != cell) | (
                    nodes[batch, None] < nodes[members]
                )
                yield batch, members, is_link & (dims[batch, None] == dims[members])
