"""Compare streaming results after restarts and failures with a batch run over the full feed."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from paxlens.catalog import discover_jobs
from paxlens.plans import streams
from paxlens.sources import snapshots
from paxlens.streaming import feed
from tests import made_up
from tests.support import assert_matches_statement

STREAMS = discover_jobs(streams)


@pytest.fixture
def data_dir(tmp_path):
    """Create a data directory with training data, models and an empty survey feed."""
    rng = random.Random(4)
    data_path = tmp_path / "data"
    train_rows = [
        made_up.make_respondent(id, **made_up.edge_case_answers(rng))
        for id in range(40)
    ]
    made_up.write_table(data_path, "train_raw", train_rows)
    made_up.write_models(data_path)
    (data_path / "survey_feed.parquet").mkdir()
    return str(data_path)


@pytest.fixture
def batches():
    """Return three batches of out-of-order records, with duplicates and updates across batches."""
    rows = made_up.edge_case_feed(random.Random(9), 120)
    return [rows[0::3], rows[1::3], rows[2::3]]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_restarts(
    spark, data_dir, batches, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(feed, "MAX_SNAPSHOTS", 3)
    assert STREAMS[name](spark, data_dir, str(tmp_path)).isEmpty()
    for batch_index, rows in enumerate(batches):
        made_up.write_feed_file(data_dir, f"batch-{batch_index}", rows)
        assert_matches_statement(
            STREAMS[name](spark, data_dir, str(tmp_path)), name, data_dir
        )
    assert_matches_statement(
        STREAMS[name](spark, data_dir, str(tmp_path)), name, data_dir
    )


def test_stored_scores_have_one_row_per_id_after_every_run(
    spark, data_dir, batches, tmp_path
):
    for batch_index, rows in enumerate(batches):
        made_up.write_feed_file(data_dir, f"batch-{batch_index}", rows)
        streams.stream_current_scores(spark, data_dir, str(tmp_path))
        scores_df = snapshots.read(spark, f"{tmp_path}/v3.0/current_scores/table")
        assert_matches_statement(
            scores_df.drop("submitted_at"), "stream_current_scores", data_dir
        )


@pytest.mark.parametrize("name", ["stream_current_scores", "stream_daily_satisfaction"])
def test_batch_replay_is_idempotent_after_failure_between_publish_and_commit(
    spark, data_dir, batches, tmp_path, monkeypatch, name
):
    made_up.write_feed_file(data_dir, "batch-0", batches[0])
    STREAMS[name](spark, data_dir, str(tmp_path))
    made_up.write_feed_file(data_dir, "batch-1", batches[1])
    original_publish = snapshots.publish

    def publish_and_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(snapshots, "publish", publish_and_fail)
        STREAMS[name](spark, data_dir, str(tmp_path))
    made_up.write_feed_file(data_dir, "batch-2", batches[2])
    assert_matches_statement(
        STREAMS[name](spark, data_dir, str(tmp_path)), name, data_dir
    )
