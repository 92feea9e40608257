"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions only.

A *k-mer* is a run of ``k`` tokens. It is a closed syncmer if, of all its inner runs of ``s``
tokens, the one with the smallest hash is its first or its last. That depends on the k-mer alone,
so a passage has the same *anchors* wherever it stands and whatever is edited around it. Among any
``k - s`` consecutive k-mers at least one is chosen.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    count_distinct,
    inline_outer,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from paxlens.llm.skew import with_group_aggregates
from paxlens.llm.text import WORD_PATTERN, doc_id, let, text_or_empty

# A token pattern for scripts that are written without spaces.
CHARACTER_PATTERN = r"(?s)."


def closed_syncmers(
    text: Column, k: int = 5, s: int = 2, token: str = WORD_PATTERN
) -> Column:
    """A text's anchors in order, each a ``position`` in tokens from 0 and the k-mer's ``hash``.

    An edge that ties for the smallest hash counts as smallest. A text too short to hold a
    syncmer, even an empty or null one, has its whole token sequence as its only anchor.
    """
    if not 0 < s < k:
        raise ValueError(f"the inner length must lie between 0 and k = {k}, not {s}")
    offsets = range(k - s + 1)

    def starts(array: Column, length: int) -> Column:
        last = size(array) - length
        return when(last >= 0, sequence(lit(0), last)).otherwise(F.array())

    def choose(inner: Column) -> Column:
        def is_smallest(at: Column, edge: int) -> Column:
            beats = (
                inner[at + edge] <= inner[at + other]
                for other in offsets
                if other != edge
            )
            return reduce(operator.and_, beats)

        closed = F.filter(
            starts(inner, len(offsets)),
            lambda at: is_smallest(at, 0) | is_smallest(at, k - s),
        )
        covering = sorted({*range(0, k - s, s), k - s})
        return transform(
            closed, lambda at: _build_anchor(at, *(inner[at + j] for j in covering))
        )

    def anchors(tokens: Column) -> Column:
        inner = transform(
            starts(tokens, s), lambda at: xxhash64(*(tokens[at + j] for j in range(s)))
        )
        whole = F.array(_build_anchor(lit(0), tokens))
        return let(
            let(inner, choose), lambda own: when(size(own) > 0, own).otherwise(whole)
        )

    return let(regexp_extract_all(coalesce(text, lit("")), lit(token), 0), anchors)


def _build_anchor(position: Column, *content: Column) -> Column:
    return struct(position.alias("position"), xxhash64(*content).alias("hash"))


def anchor_digest(anchors: Column) -> Column:
    """A fingerprint in short: 64 hex digits that are equal for equal sequences of anchors."""
    return sha2(anchors["hash"].cast("string"), 256)


def jaccard_similarity(anchors: Column, others: Column) -> Column:
    """The Jaccard index of two fingerprints' anchor hashes: 1 for equal texts, 0 for unrelated."""
    own, other = anchors["hash"], others["hash"]
    return size(array_intersect(own, other)) / size(array_union(own, other))


def fingerprint_documents(
    docs: DataFrame, k: int = 5, s: int = 2, token: str = WORD_PATTERN
) -> DataFrame:
    """``doc_id`` and ``anchors`` of every row, without a shuffle.

    A null text counts as empty. Null ids and repeated rows are kept as they are, other columns
    are ignored, and the work is linear in the length of a text.
    """
    return docs.select(
        doc_id(), closed_syncmers(text_or_empty(), k, s, token).alias("anchors")
    )


def find_aligned_passages(fingerprints: DataFrame, min_anchors: int = 4) -> DataFrame:
    """Where documents repeat earlier ones, found from the positions of their anchors.

    Each anchor is matched with its first occurrence in the corpus alone, so a passage in a
    million documents gives a million matches and not their pairs. A document's matches with one
    ``source_id`` at one ``shift`` (its own position minus the source's) form a passage of
    ``n_anchors`` from ``first_position`` to ``last_position``. Rows without an id match nothing,
    and repeated rows count once.
    """
    anchors = fingerprints.select("doc_id", inline_outer("anchors")).dropna(
        subset="doc_id"
    )
    first = F.min(struct("doc_id", "position")).alias("first")
    shared = col("first.doc_id") < col("last_id")
    matches = with_group_aggregates(
        anchors,
        "hash",
        first,
        F.max("doc_id").alias("last_id"),
        spread_by="doc_id",
        having=shared,
    )
    return (
        matches.filter(col("doc_id") > col("first.doc_id"))
        .groupBy(
            "doc_id",
            col("first.doc_id").alias("source_id"),
            (col("position") - col("first.position")).alias("shift"),
        )
        .agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            count_distinct("position").alias("n_anchors"),
        )
        .filter(col("n_anchors") >= min_anchors)
    )
