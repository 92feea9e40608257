"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 690_000

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x130)]))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_TRAILING_PUNCTUATION}]?)")
# The fast path is enabled only if it produces the same ids as the full tokenizer on this text.
_PROBE_TEXT = " ".join(
    [
        " It's a  New\tYork e-mail:\r\n\n12 3 . . déjà \u0301vu 語 語 's camelCase",
        *(
            _LATIN_LETTERS[start : start + 9]
            for start in range(0, len(_LATIN_LETTERS), 4)
        ),
        *(f"the{punctuation} " for punctuation in _TRAILING_PUNCTUATION),
    ]
)


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def build_text_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Build an encoder from UTF-8 text to little-endian 32-bit ids, with no special tokens added.

    If the tokenizer drops whitespace and treats words independently, each distinct word is
    encoded once and cached, which produces the same ids many times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordTokenCache(tokenizer)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe_matches = cache.by_word(_PROBE_TEXT.encode()) == cache.in_full(
        _PROBE_TEXT.encode()
    )
    return (
        cache.by_word
        if probe_matches and not any(map(_PLAIN_WORD.fullmatch, added_tokens))
        else cache.in_full
    )


def _ids_to_bytes(ids: Iterable[int]) -> bytes:
    return np.array(ids, TOKEN_DTYPE).tobytes()


class _WordTokenCache(dict):
    """Cache of token ids by word. Words of only Latin letters are passed directly to the model."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            ord(letter): self._as_prepared(letter) for letter in _LATIN_LETTERS
        }

    def in_full(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return _ids_to_bytes(
            self._tokenizer.encode(decoded, add_special_tokens=False).ids
        )

    def by_word(self, text: bytes) -> bytes:
        if len(self) > MAX_REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        word_match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not word_match:
            ids = self.in_full(word)
        elif word_match[2]:
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            tokens = self._model.tokenize(word_match[1].translate(self._spelling))
            ids = _ids_to_bytes([token.id for token in tokens])
        self[word] = ids
        return ids

    def _as_prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        pieces = (
            [(normalized, ())]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(normalized)
        )
        return "".join(piece for piece, _ in pieces)
