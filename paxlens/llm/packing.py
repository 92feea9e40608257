"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A piece belongs to size class ``k`` if ``k`` such pieces fit in a sequence and ``k + 1`` do not. A
sequence of class ``k`` is closed after ``k`` pieces, regardless of their exact lengths. This needs
no search, global sort or shuffle: each task packs its own partition and holds one open sequence per
class in memory.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32, inline, substr, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paxlens.llm.batches import values_of
from paxlens.llm.text import doc_id, text_or_empty
from paxlens.llm.tokenizing import (
    TOKEN_DTYPE,
    default_tokenizer_path,
    build_text_encoder,
)
from paxlens.session import BroadcastValue

SEQUENCE_SCHEMA = (
    "sequence_id bigint, token_ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass(frozen=True)
class HarmonicPackingRule:
    """Packs pieces into sequences of ``capacity`` tokens using ``n_classes`` size classes.

    A piece that would leave more than a ``max_slack`` fraction of its slot empty is split to fill a
    slot of the next class exactly, and the remainder is handled the same way. With ``max_slack=1``
    only documents longer than a sequence are split to fit a class, at the cost of more padding.
    """

    capacity: int = 4096
    n_classes: int = 16
    max_slack: float = 0.04

    def __post_init__(self) -> None:
        if min(self.capacity, self.n_classes) < 1 or not 0 <= self.max_slack <= 1:
            raise ValueError(f"parameters out of range: {self}")

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each sequence as soon as it is complete.

        The shortest pieces form the last class and are concatenated. At the end, pieces from any
        open sequences are concatenated too, so this leaves at most one partial sequence per task.
        """
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        concat_packer = _ConcatPacker(self.capacity)
        for piece in itertools.chain.from_iterable(map(self._fitted, documents)):
            size_class = self.capacity // len(piece.ids)
            if size_class >= self.n_classes:
                yield from concat_packer.add(piece)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
        for piece in itertools.chain.from_iterable(open_sequences.values()):
            yield from concat_packer.add(piece)
        if concat_packer.pieces:
            yield concat_packer.pieces

    def _fitted(self, remainder: Piece) -> Iterator[Piece]:
        while (size_class := self.capacity // len(remainder.ids)) < self.n_classes:
            if size_class and len(remainder.ids) >= (1 - self.max_slack) * (
                self.capacity // size_class
            ):
                break
            piece, remainder = remainder.cut(self.capacity // (size_class + 1))
            yield piece
        yield remainder


class _ConcatPacker:
    """Concatenates pieces into sequences, splitting them at sequence boundaries."""

    def __init__(self, capacity: int):
        self.pieces: list[Piece] = []
        self._capacity = self._room = capacity

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self._room:
            head, piece = piece.cut(self._room)
            yield [*self.pieces, head]
            self.pieces, self._room = [], self._capacity
        if len(piece.ids):
            self.pieces.append(piece)
            self._room -= len(piece.ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    rule: HarmonicPackingRule = HarmonicPackingRule(),
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, unpadded ``token_ids`` and ``pieces``.

    Token ids are little-endian uint32 values, and every document ends with the EOS token
    ``end_id``. Empty or null text produces only that token, and long documents span sequences.
    Every row is packed: duplicates are not removed and a null ``doc_id`` stays null. Other columns
    are ignored, and empty input gives empty output. Sequence ids are unique but not consecutive.
    Rows are sorted within each partition first, so task retries are deterministic.
    """
    tokenizer_bc = BroadcastValue(
        Path(tokenizer_path or default_tokenizer_path()).read_text("utf-8")
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    eos_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = build_text_encoder(tokenizer_bc.value)
        for batch in batches:
            for document_id, text in zip(*map(values_of, batch.columns)):
                ids = np.frombuffer(encode(text) + eos_bytes, TOKEN_DTYPE)
                yield Piece(document_id, len(ids), 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = itertools.count(TaskContext.get().partitionId() << 32)
        records = map(
            _build_sequence_record, sequence_ids, rule.pack(tokenize_batches(batches))
        )
        while batch_records := list(itertools.islice(records, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_records, schema)

    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
    return sorted_texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def _build_sequence_record(sequence_id: int, pieces: list[Piece]) -> dict:
    offsets = itertools.accumulate((len(piece.ids) for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "token_ids": b"".join(piece.ids.tobytes() for piece in pieces),
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences to one row per piece, with its token ``ids`` and their CRC-32."""

    def with_ids(piece: Column) -> Column:
        byte_offset, byte_length = (
            piece[name] * TOKEN_DTYPE.itemsize for name in ("offset", "length")
        )
        return piece.withField("ids", substr("token_ids", byte_offset + 1, byte_length))

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_ids)))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
