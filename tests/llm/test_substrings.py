"""Test passage deduplication against a brute-force window index, and recompression consistency."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paxlens.llm import recompression
from paxlens.llm.substrings import remove_duplicate_passages
from tests.llm.corpus import edge_case_rows, documents, random_text, words_of
from tests.support import assert_same_rows, get_physical_plan

TOKEN_HASHES = np.random.PCG64(1).random_raw(5000)


def _brute_force_deduplicate(rows, window):
    def get_ngrams(text):
        words = words_of(text)
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    def rank(id):
        return float("inf") if id is None else id

    first_seen = {}
    for id, text, _ in sorted(rows, key=lambda row: rank(row[0])):
        for ngram in get_ngrams(text):
            first_seen.setdefault(ngram, rank(id))
    for id, text, _ in rows:
        duplicate_starts = (
            i
            for i, ngram in enumerate(get_ngrams(text))
            if first_seen[ngram] < rank(id)
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        yield id, len(retained_words) + len(removed_positions), len(
            removed_positions
        ), " ".join(retained_words)


def _corpus(window):
    rng = random.Random(window)
    passages = [
        random_text(rng, n) for n in (window - 1, window, window + 1, 3 * window, 400)
    ]
    passages += ["a " * 2 * window, "a b " * window, "a a b " * window]

    def make_text():
        parts = [
            rng.choice([*passages, random_text(rng, 9)])
            for _ in range(rng.randint(1, 4))
        ]
        words = " ".join(parts).split()[rng.randrange(3) :]
        return rng.choice([" ", "\n\t"]).join(
            w if rng.random() > 0.01 else "typo" for w in words
        )

    exact_duplicates = [(id, passages[4], "web") for id in range(300, 360)]
    partial_duplicates = [
        (id, make_text(), "web") for id in rng.sample(range(300), 120)
    ]
    return partial_duplicates + exact_duplicates + edge_case_rows(70_000)


@pytest.mark.parametrize("window", [50, 12, 1])
def test_passage_deduplication_matches_brute_force(spark, window):
    rows = _corpus(window)
    assert_same_rows(
        remove_duplicate_passages(documents(spark, rows), window),
        _brute_force_deduplicate(rows, window),
    )


def test_texts_are_shuffled_once(spark, tmp_path):
    documents(spark, _corpus(50)[:150]).write.parquet(f"{tmp_path}/docs")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = remove_duplicate_passages(session.read.parquet(f"{tmp_path}/docs"))
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet")
        == 1
    )


def test_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.integers(1, 400), st.integers(0, 70), st.integers(0, 70), st.integers(0, 999))
def test_window_symbol_is_independent_of_context(
    vocab_size, prefix_len, suffix_len, seed
):
    hashes = np.random.default_rng(seed).choice(
        TOKEN_HASHES[:vocab_size], prefix_len + 60 + suffix_len
    )
    expected = recompression.compute_window_symbols(
        hashes[prefix_len : prefix_len + 60], 50
    )
    assert list(
        recompression.compute_window_symbols(hashes, 50)[prefix_len : prefix_len + 11]
    ) == list(expected)


def test_symbols_are_shared_by_many_windows():
    symbols = recompression.compute_window_symbols(
        np.random.default_rng(0).choice(TOKEN_HASHES, 100_000), 50
    )
    assert len(set(symbols)) < len(symbols) / 15
    assert np.mean(symbols == recompression.NO_SYMBOL) < 0.001
