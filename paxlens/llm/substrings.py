"""Passage-level deduplication against earlier documents, using recompression.

Consecutive windows with the same interior symbol form a *span*. Spark filters the spans in three
aggregations, each partially aggregated before its shuffle and salted for its join:

1. A span whose symbol occurs in no other document is not a duplicate. This rules out most text.
2. A span whose words match a span in an earlier document is removed entirely.
3. Individual windows are compared only where a symbol occurs in different contexts.

Symbols only identify candidates. Duplicates are verified with 128-bit digests of the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    nullif,
    xxhash64,
)

from paxlens.llm.batches import chunks, values_of
from paxlens.llm.recompression import compute_window_symbols
from paxlens.llm.skew import with_group_aggregates
from paxlens.llm.text import doc_id, text_or_empty
from paxlens.session import checkpoint
from paxlens.sources.scratch import ScratchDirectory, eager_shuffle_cleanup

# Documents are ordered by ``doc`` and identified by the composite key (``doc``, ``text_hash``).
_DOCUMENT_KEYS = ["doc", "text_hash"]
_SPAN_SCHEMA = "doc bigint, text_hash bigint, start int, n_windows int, digest binary"
_MAX_DOC_ID = 2**63 - 1


def remove_duplicate_passages(docs: DataFrame, window_size: int = 50) -> DataFrame:
    """Remove every run of ``window_size`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, before any removal. Each output row has
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, joined by single
    spaces).

    Null text is treated as empty, and text shorter than a window keeps all its words. Rows with
    the same id are not deduplicated against each other, so duplicate rows get identical results.
    Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        coalesce(doc_id(), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    spark = docs.sparkSession
    with ScratchDirectory(spark) as scratch, eager_shuffle_cleanup(spark):
        spans = scratch.advance(_extract_symbol_spans(texts, window_size))
        candidates = scratch.advance(_filter_shared_symbols(spans))
        flagged_spans = checkpoint(_flag_duplicate_spans(candidates).drop("digest"))

    unmatched_spans = _group_spans_by_document(
        _filter_shared_symbols(flagged_spans.filter("NOT is_repeat"))
    )
    flagged_windows = _flag_duplicate_spans(
        _explode_windows(texts.join(unmatched_spans, _DOCUMENT_KEYS), window_size)
    )
    duplicates = (
        flagged_spans.drop("symbol")
        .unionByName(flagged_windows.drop("digest"))
        .filter("is_repeat")
    )
    result = _remove_spans(
        texts.join(_group_spans_by_document(duplicates), _DOCUMENT_KEYS, "left"),
        window_size,
    )
    return result.select(
        nullif("doc", lit(_MAX_DOC_ID)).alias("doc_id"),
        "n_words",
        "n_removed",
        col("kept").cast("string").alias("kept_text"),
    )


def _filter_shared_symbols(spans: DataFrame) -> DataFrame:
    is_shared = (F.min("doc") < F.max("doc")).alias("shared")
    shared_spans = with_group_aggregates(
        spans, "symbol", is_shared, spread_by="doc", having=col("shared")
    )
    return shared_spans.drop("shared")


def _flag_duplicate_spans(spans: DataFrame) -> DataFrame:
    with_origin = with_group_aggregates(
        spans, "digest", F.min("doc").alias("origin"), spread_by="doc"
    )
    return with_origin.withColumn("is_repeat", col("doc") > col("origin")).drop(
        "origin"
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        flatten(collect_set(array("start", "n_windows"))).alias("spans")
    )


def _iter_tokenized_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Iterate over chunks of rows, with each text split into words."""
    rows = (row for batch in batches for row in zip(*map(values_of, batch.columns)))
    tokenized_rows = (
        (doc, text_hash, text.split(), *rest) for doc, text_hash, text, *rest in rows
    )
    return chunks(tokenized_rows, lambda row: len(row[2]))


def _build_span_batch(
    rows: Sequence[tuple],
    row_indices: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    window_size: int,
) -> pa.RecordBatch:
    """Build a batch of spans, each covering ``counts`` windows of the row at ``row_indices``."""
    spans = zip(
        row_indices.tolist(),
        starts.tolist(),
        (starts + counts + window_size - 1).tolist(),
    )
    digests = [
        xxhash.xxh3_128_digest(b" ".join(rows[i][2][start:end]))
        for i, start, end in spans
    ]
    doc_keys = np.array([row[:2] for row in rows], np.int64)[row_indices].T
    columns = [*doc_keys, starts.astype(np.int32), counts.astype(np.int32)]
    names = [*_DOCUMENT_KEYS, "start", "n_windows", "digest"]
    return pa.record_batch([*columns, pa.array(digests, pa.binary())], names)


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def _extract_symbol_spans(texts: DataFrame, window_size: int) -> DataFrame:
    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_tokenized_chunks(batches):
            # A window's symbol is independent of its context, so texts can be concatenated.
            words = chain.from_iterable(row[2] for row in rows)
            word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
            lengths = np.array([len(row[2]) for row in rows])
            n_windows = np.maximum(lengths - window_size + 1, 0)
            row_indices = np.repeat(np.arange(len(rows)), n_windows)
            starts = _concat_ranges(n_windows)
            symbols = compute_window_symbols(word_hashes, window_size)[
                (lengths.cumsum() - lengths)[row_indices] + starts
            ]
            span_offsets = np.flatnonzero(
                (starts == 0) | (symbols != np.roll(symbols, 1))
            )
            counts = np.diff(span_offsets, append=len(starts))
            batch = _build_span_batch(
                rows,
                row_indices[span_offsets],
                starts[span_offsets],
                counts,
                window_size,
            )
            yield batch.append_column(
                "symbol", pa.array(symbols[span_offsets].view(np.int64))
            )

    return texts.mapInArrow(extract_spans, f"{_SPAN_SCHEMA}, symbol bigint")


def _explode_windows(texts_and_spans: DataFrame, window_size: int) -> DataFrame:
    def explode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_tokenized_chunks(batches):
            span_starts, counts = (
                np.concatenate([row[3] for row in rows]).reshape(-1, 2).T
            )
            row_indices = np.repeat(
                np.arange(len(rows)), [len(row[3]) // 2 for row in rows]
            )
            starts = np.repeat(span_starts, counts) + _concat_ranges(counts)
            yield _build_span_batch(
                rows,
                np.repeat(row_indices, counts),
                starts,
                np.ones_like(starts),
                window_size,
            )

    return texts_and_spans.mapInArrow(explode_spans, _SPAN_SCHEMA)


def _remove_spans(texts_and_spans: DataFrame, window_size: int) -> DataFrame:
    def remove_row_spans(
        doc: int, _: int, words: list[bytes], spans: list[int] | None
    ) -> tuple:
        remaining_words = words
        if spans:
            keep_mask = np.ones(len(words), bool)
            for start, count in zip(spans[::2], spans[1::2]):
                keep_mask[start : start + count + window_size - 1] = False
            remaining_words = list(compress(words, keep_mask.tolist()))
        return (
            doc,
            len(words),
            len(words) - len(remaining_words),
            b" ".join(remaining_words),
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_tokenized_chunks(batches):
            columns = zip(*(remove_row_spans(*row) for row in rows))
            yield pa.record_batch(
                list(map(list, columns)), ["doc", "n_words", "n_removed", "kept"]
            )

    schema = "doc bigint, n_words bigint, n_removed bigint, kept binary"
    return texts_and_spans.mapInArrow(process_batches, schema)
