"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so losing an executor recomputes at most part of one stage.
See each operator for its handling of null and empty texts, null ids, duplicate rows and extra
columns. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from paxlens.llm import packing, queries, secret_scan, simhash, toxicity
from paxlens.session import build_session, output_folder
from paxlens.sources import snapshots
from paxlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Each row is classified on its full text only. Null and empty texts are kept.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming radius 3), keeping the first per cluster.

    Null and empty texts form a single cluster, and exact duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and example keys without dropping any documents.

    Rows with no findings, including those with a null text, pass through unchanged.
    """
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, then shuffle the documents.

    Null is a separate source, null texts have zero words, and duplicate rows are sampled together.
    """
    return queries.build_weighted_mixture(docs).documents(shuffle=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 4,096-token sequences, returning one row per piece with its position and token ids.

    Every copy of a document is packed. A null or empty text yields only the end token.
    """
    return packing.explode_pieces(packing.pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing one table per stage to ``out_dir``."""
    output_root = output_folder(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = snapshots.publish(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder of the tables documents and labels")
    parser.add_argument("out_dir", help="folder for the stages' tables")
    options = parser.parse_args()
    run_pipeline(build_session("paxlens corpus"), options.data_dir, options.out_dir)
