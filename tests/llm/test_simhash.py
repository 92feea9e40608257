"""Test SimHash, bit-sliced Hamming distances and connected components against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from paxlens.llm import simhash
from paxlens.llm.bit_planes import find_pairs_within_radius
from paxlens.llm.components import with_connected_components
from paxlens.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    edge_case_rows,
    connected_components,
    documents,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def _fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _clustered_fingerprints(rng, size):
    """Generate clusters by flipping up to five bits of previously generated fingerprints."""
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 10])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    fingerprints = _clustered_fingerprints(random.Random(radius), 400)
    bucket_ends = np.repeat([1, 64, 65, 70, 270, 400], [1, 63, 1, 5, 200, 130])
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in itertools.combinations(range(400), 2)
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bit_flips_preserve_a_bucket_key(n_fingerprints, n_masks):
    masks = simhash.build_bucket_masks(n_fingerprints, radius=3)
    flips = map(sum, itertools.combinations([1 << bit for bit in range(64)], 3))
    assert len(masks) == n_masks and not any(
        all(flip & mask for mask in masks) for flip in flips
    )


@pytest.mark.parametrize("mask", simhash.build_bucket_masks(10, radius=3))
def test_any_three_unmasked_bit_flips_preserve_a_refined_bucket_key(mask):
    refined_masks = simhash.refine_mask(mask, radius=3)
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    flips = map(sum, itertools.combinations(unmasked_bits, 3))
    assert all(refined & mask == mask != refined for refined in refined_masks)
    assert not any(all(flip & refined for refined in refined_masks) for flip in flips)


@pytest.mark.parametrize("tiles_per_bucket", [5, 500], ids=["split", "only tiled"])
def test_oversized_buckets_preserve_components(spark, monkeypatch, tiles_per_bucket):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_TILE", 4)
    monkeypatch.setattr(simhash, "TILES_PER_BUCKET", tiles_per_bucket)
    fingerprints = _clustered_fingerprints(random.Random(7), 500)
    signed = np.array(fingerprints, np.uint64).astype(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    groups = connected_components(
        range(500), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    result_df = simhash.with_fingerprint_components(df).select("doc_id", "component_id")
    assert_same_rows(result_df, [(id, min(members)) for id, members in groups.items()])


def test_near_duplicate_cluster_is_split_into_bounded_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_TILE", 16)
    cluster_df = spark.range(2**12).selectExpr("shiftleft(id, 52) AS node")
    with ScratchDirectory(spark) as scratch:
        sizes = simhash._find_candidate_buckets(cluster_df, 3, scratch).toPandas()[
            "size"
        ]
    assert len(sizes) == 4 * 4 * 2**12 and sizes.max() <= 16 * simhash.TILES_PER_BUCKET


def test_long_chain_forms_single_component(spark):
    nodes_df = spark.range(300).selectExpr("id AS node", "1000 - id AS first_id")
    endpoints = "id * 77 % 257, (id + 1) * 77 % 257"
    edges_df = spark.range(256).selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS parent"
    )
    result_df = with_connected_components(nodes_df, edges_df).select(
        "node", "component_id"
    )
    assert_same_rows(result_df, [(node, 1000 - max(node, 256)) for node in range(300)])


def test_groups_and_deduplicates_edge_case_corpus(spark):
    rng = random.Random(4)
    original = random_text(rng, 2000)
    rows = edge_case_rows(70_000) + [
        (id, f"{original} {random_text(rng, id)}", "") for id in range(30)
    ]
    fingerprints = [_fingerprint(text) for _, text, _ in rows]
    groups = connected_components(
        range(len(rows)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    min_ids = {
        i: min(rows[j][0] for j in members if rows[j][0] is not None)
        for i, members in groups.items()
    }
    docs = documents(spark, rows)
    expected = [(rows[i][0], f"{fingerprints[i]:016x}", min_ids[i]) for i in groups]
    assert_same_rows(simhash.find_near_duplicate_groups(docs), expected)

    deduped = collect_rows(simhash.drop_near_duplicates(docs))
    assert set(deduped) == {
        (*rows[i], *CLASHING_COLUMNS) for i in groups if rows[i][0] == min_ids[i]
    }
    assert len(deduped) == len(set(map(min, groups.values()))) < len(rows) - 20


def test_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped_df = simhash.drop_near_duplicates(
        documents(session, [(1, "a", ""), (None, "b", "")])
    )
    assert "Exchange" not in get_physical_plan(deduped_df).partition("LeftSemi")[0]


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
