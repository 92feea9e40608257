"""Test that sequence packing preserves every document's token IDs and needs little padding."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from paxlens.llm import packing, tokenizing
from paxlens.llm.packing import HarmonicPackingRule, Piece
from tests.llm.corpus import edge_case_rows, documents, random_text
from tests.support import collect_rows


def _read_vocabulary(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_fast_paths_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 500)
    vocabulary = _read_vocabulary(name)
    encode = tokenizing.build_text_encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary)
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x180)),
        *" .,ea" * 60,
        "'s",
        "\u0301",
        "Σ",
        "語",
        "<|endoftext|>",
    ]
    for text in ("".join(rng.choices(fragments, k=30)) for _ in range(2000)):
        ids = np.frombuffer(encode(text.encode()), tokenizing.TOKEN_DTYPE)
        assert list(ids) == tokenizer.encode(text, add_special_tokens=False).ids


def _packed_lengths(rule, lengths):
    pieces = (Piece(id, n, 0, np.zeros(n)) for id, n in enumerate(lengths))
    return [[len(piece.ids) for piece in sequence] for sequence in rule.pack(pieces)]


def test_size_class_emits_sequence_at_fixed_piece_count():
    rule = HarmonicPackingRule(capacity=60, n_classes=5, max_slack=1)
    sequences = _packed_lengths(rule, [21, 16, 31, 20, 30, 17, 130, 25, 40])
    assert sequences == [[31], [21, 30], [16, 20, 17], [60], [60], [40], [10, 25]]


@pytest.mark.parametrize(
    "rule",
    [HarmonicPackingRule(), HarmonicPackingRule(7, 16, 0), HarmonicPackingRule(100, 1)],
)
def test_only_last_sequence_may_exceed_max_slack(rule):
    lengths = np.random.default_rng(0).lognormal(6, 1.5, 300).astype(int) + 1
    seq_lengths = [
        sum(sequence)
        for sequence in _packed_lengths(rule, [*lengths, 2 * rule.capacity])
    ]
    assert (
        sum(seq_lengths) == lengths.sum() + 2 * rule.capacity
        and max(seq_lengths) <= rule.capacity
    )
    assert min(seq_lengths[:-1]) >= (1 - rule.max_slack) * (
        rule.capacity - rule.n_classes
    )


def test_every_token_appears_in_exactly_one_piece(spark):
    rng = random.Random(5)
    rows = edge_case_rows(20_000) + [
        (id, random_text(rng, rng.randrange(900)), "") for id in range(80)
    ]
    sequences_df = packing.pack_documents(documents(spark, rows))
    tokenizer = Tokenizer.from_str(_read_vocabulary("word_bpe_49k.json"))
    expected = Counter()
    actual = Counter()
    end_offsets = Counter()
    for id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((id, len(ids), *entry) for entry in enumerate(ids))
    pieces = sorted(
        collect_rows(packing.explode_pieces(sequences_df)), key=lambda piece: piece[5:7]
    )
    for id, start, length, checksum, doc_tokens, sequence, offset, ids in pieces:
        assert (offset, checksum, len(ids)) == (
            end_offsets[sequence],
            zlib.crc32(ids),
            4 * length,
        )
        end_offsets[sequence] += length
        indexed_tokens = enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        actual.update((id, doc_tokens, *entry) for entry in indexed_tokens)
    assert actual == expected and max(end_offsets.values()) <= 4096
    assert sum(end < 0.95 * 4096 for end in end_offsets.values()) <= 3


def test_empty_input(spark):
    assert packing.explode_pieces(
        packing.pack_documents(documents(spark, []))
    ).isEmpty()
