"""Test closed syncmers against a reference implementation, and syncmer-based passage alignment."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from paxlens.llm import syncmers
from tests.llm.corpus import (
    assert_runs_no_python,
    edge_case_rows,
    documents,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def _syncmer_positions(tokens, k, s):
    def hash_smer(smer):
        seed = 42
        for token in smer:
            seed = xxhash.xxh64_intdigest(token.encode(), seed)
        return seed ^ 2**63

    smer_hashes = [hash_smer(tokens[i : i + s]) for i in range(len(tokens) - s + 1)]
    kmers = enumerate(
        smer_hashes[i : i + k - s + 1] for i in range(len(tokens) - k + 1)
    )
    return [i for i, hashes in kmers if min(hashes) in (hashes[0], hashes[-1])] or [0]


@pytest.mark.parametrize(
    ("k", "s", "token", "split"),
    [
        (5, 2, syncmers.WORD_PATTERN, words_of),
        (9, 3, syncmers.CHARACTER_PATTERN, lambda text: list(text or "")),
    ],
)
def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark, k, s, token, split):
    rows = [*edge_case_rows(20_000), (1, "tie " * 12, "web")]
    result_df = syncmers.fingerprint_documents(documents(spark, rows), k, s, token)
    expected = [(id, _syncmer_positions(split(text), k, s)) for id, text, _ in rows]
    assert_same_rows(result_df.select("doc_id", "anchors.position"), expected)
    assert_runs_no_python(result_df)
    assert get_physical_plan(result_df).count("Exchange") == get_physical_plan(
        documents(spark, rows)
    ).count("Exchange")


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (random_text(random.Random(seed), 400) for seed in range(3))
    pairs = [
        (first, first),
        (None, ""),
        (f"{first} {second}", f"{third} {first}"),
        (first, second),
    ]
    similarity = syncmers.jaccard_similarity(
        *(syncmers.closed_syncmers(col(name)) for name in "ab")
    )
    actual = collect_rows(
        spark.createDataFrame(pairs, "a string, b string").select(similarity)
    )
    assert [value for (value,) in actual] == [1, 1, pytest.approx(1 / 3, abs=0.05), 0]


def test_shifted_passage_aligns_with_first_occurrence(spark):
    passage = random_text(random.Random(1), 60)
    prefix = random_text(random.Random(2), 17)
    shifted = (7, f"{prefix} {passage}", "")
    rows = [
        (1, passage, ""),
        shifted,
        shifted,
        (8, passage, ""),
        (None, passage, ""),
        (9, None, ""),
    ]
    result_df = syncmers.find_aligned_passages(
        syncmers.fingerprint_documents(documents(spark, rows))
    )
    first, *_, last = anchors = _syncmer_positions(passage.split(), 5, 2)
    expected = [
        (id, 1, offset, first + offset, last + offset, len(anchors))
        for id, offset in ((7, 17), (8, 0))
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_and_invalid_lengths(spark):
    assert syncmers.find_aligned_passages(
        syncmers.fingerprint_documents(documents(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError):
        syncmers.closed_syncmers(col("text"), k=3, s=3)
