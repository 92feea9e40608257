"""End-to-end tests of the five-stage pipeline. The toxic text and credential are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from paxlens.sources import snapshots
from tests.llm.corpus import edge_case_rows, documents, random_text, words_of


def _run_pipeline(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return corpus_pipeline.run_pipeline(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(3)
    toxic_ids = range(0, 200, 10)
    rows = [
        (id, random_text(rng, 80) + " nitwit" * (id in toxic_ids), "abc"[id % 3])
        for id in range(200)
    ]
    rows += [(300, rows[1][1], "a"), (301, "my password=made-up-2718 is safe", "a")]
    rows += edge_case_rows(5000)
    labels = [(id, int(id in toxic_ids)) for id in range(150)] + [(None, 1), (1, None)]
    pieces = _run_pipeline(spark, tmp_path, rows, labels).collect()

    tables = [
        snapshots.read(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(table.dtypes == documents(spark, []).dtypes for table in tables[:-1])
    non_toxic, deduped, redacted, mixed = (table.collect() for table in tables[:-1])
    assert Counter(row[:3] for row in non_toxic) == Counter(
        r for r in rows if r[0] not in toxic_ids
    )
    assert {r.doc_id for r in non_toxic} - {r.doc_id for r in deduped} == {
        300,
        901,
        902,
        None,
    }
    assert [row.text for row in set(redacted) - set(deduped)] == [
        "my [CREDENTIAL] is safe"
    ]
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in output) for output in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) < 3000
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_input(spark, tmp_path):
    assert _run_pipeline(spark, tmp_path, [], []).isEmpty()
