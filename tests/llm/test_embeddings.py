"""Tests for near-duplicate embedding search against brute force, and for cell probe order."""

import math

import numpy as np
import pytest

from paxlens.llm import embeddings, multi_index
from paxlens.llm.cliques import NO_CLIQUE, Cliques
from paxlens.llm.components import merge_block, merge_roots
from paxlens.llm.multi_index import MultiIndex
from tests.llm.corpus import connected_components, with_clashing_columns
from tests.support import assert_same_rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df.coalesce(3))


def _normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _expected_adjacency(vectors):
    return (_normalize(vectors) @ _normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_cells_are_traversed_nearest_first():
    vectors = _normalize(np.random.default_rng(0).normal(size=(200, 7)))
    index = MultiIndex.fit(vectors, k=6, threshold=0.9, target_recall=0.9)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    nearest_first = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    np.testing.assert_array_equal(
        np.column_stack(list(index.traverse(vectors))), nearest_first
    )
    assert index.recall >= 0.9 and index.n_probes < index.n_cells / 3


def test_reach_covers_exactly_the_probed_cells():
    vectors = _normalize(np.random.default_rng(3).normal(size=(400, 9)))
    index = MultiIndex.fit(vectors, k=12, threshold=0.9, target_recall=0.9)
    probes = index.probes(vectors)
    cells = np.arange(0, index.n_cells, 5)
    queries_by_cell = index.visitors(
        vectors, index.reach(vectors, probes[:, -1]), cells
    )
    for cell, query_indices in zip(cells, queries_by_cell, strict=True):
        np.testing.assert_array_equal(
            query_indices, np.flatnonzero((probes == cell).any(axis=1))
        )


@pytest.mark.parametrize("seed", [0, 1])
def test_reported_recall_holds_for_unseen_vectors_with_few_samples_per_centroid(seed):
    rng = np.random.default_rng(100 + seed)
    sample, unseen, noise = (_normalize(rng.normal(size=(2400, 64))) for _ in range(3))
    index = MultiIndex.fit(
        sample, len(sample) // 8, threshold=0.9, target_recall=0.97, seed=seed
    )
    orthogonal = _normalize(
        noise - (noise * unseen).sum(axis=1, keepdims=True) * unseen
    )
    probes = index.probes(unseen)
    neighbour_probes = index.probes(0.9 * unseen + math.sqrt(0.19) * orthogonal)
    lower, higher = np.where(
        probes[:, :1] <= neighbour_probes[:, :1],
        [probes, neighbour_probes],
        [neighbour_probes, probes],
    )
    recall = (lower == higher[:, :1]).any(axis=1).mean()
    assert index.recall >= 0.97 and recall == pytest.approx(index.recall, abs=0.015)


def test_codebook_training_excludes_both_vectors_of_evaluation_pairs(monkeypatch):
    k_means = multi_index._k_means
    neighbours_at = multi_index._neighbours_at
    train_inputs = []
    eval_inputs = []

    def make_spy(func, captured_inputs):
        def wrapper(vectors, *args):
            captured_inputs.append(vectors)
            return func(vectors, *args)

        return wrapper

    monkeypatch.setattr(multi_index, "_k_means", make_spy(k_means, train_inputs))
    monkeypatch.setattr(
        multi_index, "_neighbours_at", make_spy(neighbours_at, eval_inputs)
    )
    rng = np.random.default_rng(7)
    near_duplicates = np.repeat(
        rng.normal(size=(200, 64)), 2, axis=0
    ) + 0.1 * rng.normal(size=(400, 64))
    MultiIndex.fit(_normalize(near_duplicates), k=10, threshold=0.9, target_recall=0.97)
    assert (
        len(train_inputs[0]) >= 200
        and (eval_inputs[0] @ np.hstack(train_inputs).T).max() < 0.9
    )


def test_probes_all_cells_when_sample_is_too_small_for_holdout():
    index = MultiIndex.fit(np.eye(3, 4), k=3, threshold=0.9, target_recall=0.97)
    assert (index.n_probes, index.recall) == (index.n_cells, 1)


@pytest.mark.parametrize("density", [0, 0.03, 0.08, 0.9])
def test_merge_block_matches_pairwise_merge(density):
    rng = np.random.default_rng(4)
    left = rng.permutation(90)[:40]
    right = rng.permutation(90)[:30]
    is_link = rng.random((40, 30)) < density
    i, j = np.nonzero(is_link)
    expected = merge_roots(np.arange(90), left[i], right[j])
    np.testing.assert_array_equal(
        merge_block(np.arange(90), left, right, is_link), expected
    )


def test_recall_against_brute_force_on_links_near_the_threshold(spark):
    rng = np.random.default_rng(1)
    originals = _normalize(rng.normal(size=(2500, 64)))
    vectors = np.vstack(
        [originals, 3 * (originals + 0.46 * _normalize(rng.normal(size=(2500, 64))))]
    )
    result = embeddings.find_near_duplicate_vectors(
        _frame(spark, list(enumerate(vectors.tolist())))
    )
    actual = result.toPandas().sort_values("vec_id")
    expected = _expected_adjacency(vectors).sum(axis=1)
    assert (actual.n_links <= expected).all() and expected.sum() > 4000
    assert (
        actual.n_links.sum() / expected.sum() >= 0.95
        and actual.index_recall.min() >= 0.97
    )


def test_exhaustive_search_across_tiles_finds_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_BYTES", 20 * 6 * 8)
    fit = MultiIndex.fit
    monkeypatch.setattr(
        MultiIndex, "fit", lambda *args: MultiIndex(fit(*args).codebooks, 10**6)
    )
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(200, 6))
    vectors = np.vstack(
        [originals, originals[0] + 0.1 * rng.normal(size=(100, 6)), originals[[5] * 30]]
    )
    adjacency = _expected_adjacency(vectors)
    components = connected_components(range(len(vectors)), lambda a, b: adjacency[a, b])
    result = embeddings.find_near_duplicate_vectors(
        _frame(spark, list(enumerate(vectors.tolist())))
    )
    expected = [
        (id, adjacency[id].sum(), min(members), id == min(members))
        for id, members in components.items()
    ]
    assert_same_rows(result.drop("index_recall"), expected)


def test_all_pairs_in_a_clique_meet_similarity_threshold():
    rng = np.random.default_rng(5)
    clusters = np.eye(4)[rng.integers(2, size=900)] + 0.12 * rng.normal(size=(900, 4))
    vectors = _normalize(
        rng.permutation(np.vstack([clusters, rng.normal(size=(600, 4))]))
    )
    clique_ids = Cliques.fit(vectors[:500], threshold=0.9, min_members=60).numbers(
        vectors
    )
    assert set(clique_ids) == {NO_CLIQUE, 0, 1}
    for members in (vectors[clique_ids == 0], vectors[clique_ids == 1]):
        assert len(members) > 250 and 0.9 <= (members @ members.T).min() < 0.92
    assert not len(Cliques.fit(vectors[[0] * 9], threshold=1, min_members=2).centres)


@pytest.mark.parametrize("others", [[], [[1.0] * 9, [1.0] * 8 + [0.0], [-1.0] * 8]])
def test_large_near_duplicate_cluster_is_counted_with_linear_cost(
    spark, monkeypatch, others
):
    monkeypatch.setattr(embeddings, "TILE_BYTES", 50 * 8 * 8)
    original_verified = embeddings._verified
    tile_row_counts = []

    def counting_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verified(tiles_df, *args)

    monkeypatch.setattr(embeddings, "_verified", counting_spy)
    cluster = (1 + 0.05 * np.random.default_rng(6).normal(size=(3000, 8))).tolist()
    rows = list(enumerate(cluster + cluster[:10] + others))
    result = embeddings.find_near_duplicate_vectors(
        _frame(spark, rows), sample_size=600
    )
    expected_others = [
        (3010, 1, 3010, True),
        (3011, 1, 3010, False),
        (3012, 0, 3012, True),
    ]
    expected = [(id, 3009, 0, id == 0) for id in range(3010)] + expected_others[
        : len(others)
    ]
    assert_same_rows(result.drop("index_recall"), expected)
    assert sum(tile_row_counts) < 3 * len(rows)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
    ]
    rows += [
        (None, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    expected = [(id, 0, id, True) for id in (*range(12), 22, 23, None)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    result = embeddings.find_near_duplicate_vectors(_frame(spark, rows))
    assert_same_rows(result.drop("index_recall"), expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert embeddings.find_near_duplicate_vectors(_frame(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        embeddings.find_near_duplicate_vectors(_frame(spark, []), threshold=1.5)
