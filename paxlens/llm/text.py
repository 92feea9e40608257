"""Shared helpers for corpus operators: word splitting, document keys and text expressions."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same id."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key and a ``row`` struct of all columns, avoiding name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def unpack_with_text(keyed_rows: DataFrame, text: Column) -> DataFrame:
    """Unpack ``to_keyed_rows`` output, replacing the text and updating ``n_chars`` if present."""
    row = col("row").withField("text", col("new_text"))
    row_schema = keyed_rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        is_unchanged = col("new_text").eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        keyed_rows.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``, avoiding per-element evaluation inside array lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the code points from each span's ``start`` to ``end`` with its ``replacement``.

    ``spans`` must be sorted by start, or null if there are none. Overlapping spans are merged and
    use the first replacement. Runtime is linear because UTF-32 allows constant-time indexing.
    """

    def apply_replacements(utf32_bytes: Column, ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark so the decoder does not strip one that is part of the text.
            segment = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_span(span: Column, index: Column) -> Column:
            prefix = decode_slice(ends[index], span["start"])
            return when(
                span["start"] >= ends[index], concat(prefix, span["replacement"])
            )

        suffix = decode_slice(element_at(ends, -1), F.length(text))
        return concat(array_join(transform(spans, render_span), ""), suffix)

    # With ends sorted independently, uncovered text lies only between an end and the next start.
    sorted_ends = array_prepend(sort_array(spans["end"]), lit(0).cast("bigint"))
    encoded_text = encode(make_valid_utf8(text), "UTF-32")
    replaced_text = let(
        encoded_text,
        lambda utf32_bytes: let(
            sorted_ends, lambda ends: apply_replacements(utf32_bytes, ends)
        ),
    )
    return when(spans.isNull(), text).otherwise(replaced_text)
