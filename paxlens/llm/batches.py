"""Helpers for processing text batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Generic, TypeVar

import pyarrow as pa

Item = TypeVar("Item")

# Approximate number of words that Python steps process at a time.
WORDS_PER_CHUNK = 200_000


def values_of(column: pa.Array) -> Iterator:
    """Iterate lazily over an Arrow column to avoid copying a whole batch of long texts."""
    return (value.as_py() for value in column)


def chunks(
    items: Iterable[Item], count_words: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks of roughly ``WORDS_PER_CHUNK`` words."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += 1 + count_words(item)
        if size >= WORDS_PER_CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class WordCache(Generic[Item]):
    """Task-local cache for an expensive per-word function, cleared when it exceeds capacity."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Item]], capacity: int = 690_000
    ):
        self._compute, self._capacity = compute, capacity
        self._known: dict[str, Item] = {}

    def lookup(self, texts: Iterable[Iterable[str]]) -> Callable[[str], Item]:
        """Compute all cache misses in one call and return a getter valid until the next lookup."""
        if len(self._known) > self._capacity:
            self._known.clear()
        if misses := list(set(chain.from_iterable(texts)).difference(self._known)):
            self._known.update(zip(misses, self._compute(misses), strict=True))
        return self._known.__getitem__
