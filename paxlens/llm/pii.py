"""Replace PII with surrogates that preserve readability and referential integrity.

Mentions are deduplicated into entities, and a keyed candidate surrogate is generated for each.
Candidates are checked for collisions with each other and with all real identifiers in the corpus,
and rejected ones are regenerated. Each entity therefore has one unique surrogate across the
corpus, and no surrogate address or number matches a real one in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paxlens.functions.frames import union_all
from paxlens.llm import skew, surrogates
from paxlens.llm.batches import values_of
from paxlens.llm.entities import FAMILY_NAME, GIVEN_NAME, find_mentions
from paxlens.llm.text import document_key, to_keyed_rows, replace_spans, text_or_empty
from paxlens.session import checkpoint
from paxlens.sources.scratch import ScratchDirectory

MAX_ATTEMPTS = 40

_MENTION_SCHEMA = (
    "document struct<doc_id: bigint, text_hash: bigint>, start bigint, end bigint, "
    "entity struct<kind: string, value: string>, gender string, mention string"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_entities`` and ``replacements`` per row.

    Replaces e-mail, IP and street addresses, phone, card, bank account and social security
    numbers, and names that start with a title or a known given name. Each replacement holds the
    mention's ``start`` and ``end`` in the original text (in code points), its ``kind`` and the
    ``replacement`` string. Original values are not included in the result. The same ``key``
    produces the same surrogates, even in another corpus unless they collide there.

    Texts without PII, including null and empty ones, are unchanged. Rows with null ids and
    duplicate rows are processed normally. Other columns are ignored. Empty input returns no rows.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        mentions = skew.with_salt(scratch.store(_extract_mentions(docs)), "document")
        gender = F.min("gender").alias("gender")
        entities = mentions.groupBy("entity").agg(gender, skew.salt_bitmask())
        assignments = _with_surrogates(scratch.store(entities), key, scratch)
        doc_replacements = checkpoint(
            _aggregate_replacements(skew.salted_join(mentions, assignments, "entity"))
        )
    joined = to_keyed_rows(docs.select("doc_id", "text")).join(
        doc_replacements, "document", "left"
    )
    replacements = coalesce("replacements", array())
    return joined.select(
        "document.doc_id",
        replace_spans(col("row.text"), col("replacements")).alias("text"),
        size(replacements).cast("bigint").alias("n_entities"),
        replacements.alias("replacements"),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_MENTION_SCHEMA))

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mentions = [
                (document.as_py(), start, end, (kind, value), gender, text[start:end])
                for document, text in zip(batch["document"], values_of(batch["text"]))
                for start, end, kind, value, gender in find_mentions(text)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(mentions, pa.struct(schema))
            )

    return docs.select(document_key(), text_or_empty().alias("text")).mapInArrow(
        extract_from_batches, _MENTION_SCHEMA
    )


def _with_surrogates(
    entities: DataFrame, key: bytes, scratch: ScratchDirectory
) -> DataFrame:
    """Assign each entity a unique ``surrogate``. On a collision, the smallest entity keeps it."""

    @arrow_udf("string")
    def generate_candidates(*columns: pa.Array) -> pa.Array:
        rows = zip(*map(values_of, columns))
        return pa.array(
            [surrogates.generate_surrogate(key, *row) for row in rows], pa.string()
        )

    # Names are not unique to a person, so a real name may be used as a surrogate.
    identifiers = entities.where(~col("entity.kind").isin(GIVEN_NAME, FAMILY_NAME))
    reserved = [identifiers.select(col("entity").alias("claim"))]
    assignments = []
    pending = entities
    for attempt in range(MAX_ATTEMPTS):
        surrogate = generate_candidates(
            "entity.kind", "entity.value", "gender", lit(attempt)
        )
        candidates = pending.withColumn(
            "claim", struct("entity.kind", surrogate.alias("value"))
        )
        deduplicated = candidates.groupBy("claim").agg(
            F.min(struct("entity", "lanes")).alias("winner")
        )
        changed = deduplicated.where("claim != winner.entity")
        available = changed.join(union_all(reserved), "claim", "left_anti")
        accepted = scratch.store(available.select("claim", "winner.*"))
        reserved.append(accepted.select("claim"))
        assignments.append(
            accepted.select("entity", "lanes", col("claim.value").alias("surrogate"))
        )
        if accepted.count() == pending.count():
            return union_all(assignments)
        pending = scratch.store(pending.join(accepted, "entity", "left_anti"))
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate of their format"
    )


def _aggregate_replacements(mentions: DataFrame) -> DataFrame:
    @arrow_udf("string")
    def format_surrogates(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(surrogates.in_format, *map(values_of, columns))), pa.string()
        )

    replacement = format_surrogates(
        "mention", "entity.kind", "entity.value", "surrogate"
    )
    span = struct(
        "start", "end", "entity.kind", replacement.alias("replacement")
    ).alias("span")
    sorted_spans = sort_array(collect_set("span")).alias("replacements")
    return mentions.select("document", span).groupBy("document").agg(sorted_spans)
