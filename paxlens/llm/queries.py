"""Jobs that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from paxlens.llm import (
    chat,
    embeddings,
    mixing,
    packing,
    pii,
    secret_scan,
    simhash,
    substrings,
    syncmers,
    toxicity,
)
from paxlens.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_RATIO = 1.5
MAX_COPIES = 2
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.paxlens.surrogate.secret"


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word closed syncmers and their positions."""
    return syncmers.fingerprint_documents(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations in the ``chat_events`` log as training text with loss spans."""
    return chat.format_chats(read_table(spark, data_dir, "chat_events"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed per document as 50-word passages duplicated from earlier ones."""
    result = substrings.remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )
    return result.withColumn("kept_sha256", sha2("kept_text", 256)).drop("kept_text")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine similarity of at least 0.9."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    sequences = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return packing.explode_pieces(sequences).drop("ids")


def build_weighted_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build the training mix: 1.5 times the corpus word count, at most two copies per document."""
    return mixing.Mixture(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_RATIO, MAX_COPIES
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the training mix, along with its source's target."""
    return build_weighted_mixture(read_table(spark, data_dir, "documents")).report()


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on the labelled documents, holding out a fixed quarter for testing."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(
        toxicity.sample_labelled_texts(docs, labels.filter(~_is_held_out()))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group at Hamming radius 3."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in all documents with surrogates, using the key from the session config."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can work out the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return pii.pseudonymize(read_table(spark, data_dir, "documents"), key.encode())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and by verdict, along with their spans."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_by(field: str, values: list[str]) -> list[Column]:
        return [
            size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")
            for value in values
        ]

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_by("kind", base_kinds),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *count_by("verdict", [secret_scan.LIVE, secret_scan.COPIED]),
    )
