"""Test per-source targets and Pareto sampling against plain Python reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from paxlens.llm import mixing, skew
from paxlens.llm.queries import build_weighted_mixture
from tests.llm.corpus import assert_runs_no_python, edge_case_rows, documents, words_of
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["Zebra", "apple", "\uff5e", "\U0001f642", None]
    base_rows = [
        (id, "w " * rng.randrange(300), rng.choice(sources)) for id in range(1000, 3000)
    ]
    return base_rows + edge_case_rows(20_000) + [(1, "", "wordless")]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return build_weighted_mixture(documents(spark, rows))


def _targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if weights[source] * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        capped |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sampled_source_sizes_are_within_half_a_document_of_targets(rows, mixture):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    report = mixture.report().collect()
    assert Counter((r.doc_id, r.size) for r in report) == Counter(
        (id, len(words_of(text))) for id, text, _ in rows
    )
    for source, target in _targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert {(row.source_size, round(row.target, 4)) for row in source_rows} == {
            (sizes[source], round(target, 4))
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        full_epochs = int(target / max(1, sizes[source]))
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(2, full_epochs + 1),
        }
    assert_runs_no_python(mixture.report())


def test_sample_selects_lowest_odds_ratios(mixture):
    uniform_df = mixture._measured.where("doc_id BETWEEN 1000 AND 3000").select(
        "doc_id", "uniform"
    )
    hot_pdf = (
        mixture.report().where("source = 'hot'").join(uniform_df, "doc_id").toPandas()
    )
    u = hot_pdf.uniform
    p = hot_pdf.inclusion_probability
    copies = hot_pdf.copies[np.argsort(u / (1 - u) / (p / (1 - p)))]
    assert (
        copies.is_monotonic_decreasing and copies.nunique() == 2 and p.nunique() > 100
    )
    assert ((copies.min() + p) * hot_pdf["size"]).sum() == pytest.approx(
        hot_pdf.target[0]
    )


def test_documents_match_reported_copies_and_preserve_schema(spark, rows, mixture):
    mixed_df = mixture.documents(shuffle=True)
    assert (
        mixed_df.schema.simpleString() == documents(spark, rows).schema.simpleString()
    )
    report = mixture.report().collect()
    expected = [(row.doc_id,) for row in report for _ in range(row.copies)]
    assert_same_rows(mixed_df.select("doc_id"), expected)


def test_sample_is_independent_of_row_order_and_broadcast(
    spark, rows, mixture, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    reordered_mixture = build_weighted_mixture(
        documents(spark, rows[::-1]).repartition(5)
    )
    assert_same_rows(reordered_mixture.report(), collect_rows(mixture.report()))


def test_sample_favors_high_priority_and_excludes_sources_without_weights(spark):
    docs = documents(spark, [(id, "word", "ab"[id % 2]) for id in range(4000)])
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    mixture = mixing.Mixture(docs, weights, 0.25, priority=col("doc_id") >= 2000)
    sampled_ids = np.array(collect_rows(mixture.documents().select("doc_id")))
    assert len(sampled_ids) == 1000 and not (sampled_ids % 2).any()
    # Half the source is sampled, so inclusion probabilities are 1/2 plus or minus 1/2 * 1/2 * 1/2.
    assert (sampled_ids >= 2000).mean() == pytest.approx(0.625, abs=0.04)


def test_empty_input_produces_empty_mixture(spark):
    mixture = build_weighted_mixture(documents(spark, []))
    assert mixture.report().isEmpty() and mixture.documents().isEmpty()
