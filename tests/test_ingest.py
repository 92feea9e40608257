"""Tests for snapshots, file loads, upserts and incremental statistics under reruns and failures."""

import random
import shutil
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from paxlens.plans import ingest
from paxlens.sources import files, snapshots
from paxlens.sources.tables import read_raw
from tests import made_up
from tests.made_up import (
    csv_line,
    write_feed_file,
    make_delivery,
    make_respondent,
    write_table,
)
from tests.support import assert_matches_statement, assert_same_rows, collect_rows


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table_path = f"{tmp_path}/numbers"
    with pytest.raises(FileNotFoundError):
        snapshots.read(spark, table_path)
    snapshots.publish(spark.range(3), table_path)
    with pytest.raises(PySparkException):
        snapshots.publish(
            spark.range(99).filter("assert_true(id < 90) IS NULL"), table_path
        )
    spark.range(5).write.parquet(f"{table_path}/snapshot-000007")
    assert snapshots.read(spark, table_path).count() == 3

    snapshots.publish(snapshots.read(spark, table_path).filter("id > 0"), table_path)
    snapshots.publish(spark.range(8, 9), table_path, append=True)
    assert_same_rows(snapshots.read(spark, table_path), [(1,), (2,), (8,)])


def test_superseded_paths_lists_exactly_the_deletable_snapshots(spark, tmp_path):
    table_path = f"{tmp_path}/numbers"
    assert snapshots.superseded_paths(spark, table_path) == []
    for i, append in enumerate([False, True, False, True]):
        snapshots.publish(spark.range(i, i + 1), table_path, append=append)
    (tmp_path / "numbers" / "snapshot-000005").mkdir()
    superseded = snapshots.superseded_paths(spark, table_path)
    assert superseded == [
        f"{table_path}/snapshot-000001",
        f"{table_path}/snapshot-000002",
    ]
    for path in superseded:
        shutil.rmtree(path)
    assert_same_rows(snapshots.read(spark, table_path), [(2,), (3,)])


def test_invalid_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    for _ in range(2):
        valid_df = ingest.load_survey_files(spark, awkward_dir, str(tmp_path))
    rejected_df = snapshots.read(spark, f"{tmp_path}/rejected_lines")
    assert_same_rows(
        rejected_df.filter("file_name = 'train_000001.csv'").select(
            "line_text", "reason"
        ),
        [
            (line, reason)
            for reason, lines in made_up.BAD_LINES.items()
            for line in lines
        ],
    )
    n_lines = spark.read.parquet(f"{awkward_dir}/survey_lines.parquet").count()
    assert valid_df.count() + rejected_df.count() + 3 == n_lines
    assert read_raw(spark, str(tmp_path), "train").count() == len(made_up.GOOD_LINES)


def test_files_split_across_partitions_skip_only_header_line(spark, tmp_path):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    lines = [csv_line(id) if id % 100 else "" for id in range(1, 501)]
    (downloads / "train_1.csv").write_text("\n".join(lines) + "\n")
    (downloads / "test_1.csv").write_bytes("\r\n".join(lines[:3]).encode())
    (downloads / "notes.txt").write_text("not\ndata\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)

    valid_df = ingest.load_csv_files(session, str(downloads), f"{tmp_path}/out")
    expected = [("train", id) for id in range(2, 501) if id % 100] + [
        ("test", 2),
        ("test", 3),
    ]
    assert_same_rows(
        valid_df.filter("satisfaction = 'satisfied'").select("split", "id"), expected
    )
    rejected_df = snapshots.read(spark, f"{tmp_path}/out/rejected_lines")
    text = (downloads / "train_1.csv").read_text()
    # Every block after the first begins with the first line that starts after its byte offset.
    line_numbers = [
        line_no + (block_start and text.count("\n", 0, block_start) + 1)
        for block_start, line_no in collect_rows(
            rejected_df.select("block_start", "line_no")
        )
    ]
    assert sorted(line_numbers) == [100, 200, 300, 400, 500]


def test_upsert_is_order_independent_and_rerun_is_noop(spark, tmp_path):
    rows = made_up.edge_case_feed(random.Random(6), 150)
    train = [make_respondent(id) for id in range(30)]
    for name, batch in {"first": rows[:90], "second": rows[90:], "both": rows}.items():
        write_table(tmp_path / name, "train_raw", train)
        write_feed_file(tmp_path / name, "part", batch)

    for order in (["first", "second"], ["second", "first"]):
        out_dir = tmp_path / "-".join(order)
        for name in order:
            merged_df = ingest.upsert_responses(
                spark, f"{tmp_path}/{name}", str(out_dir)
            )
        assert_matches_statement(merged_df, "upsert_responses", tmp_path / "both")

    paths_before = set(out_dir.rglob("*"))
    ingest.upsert_responses(spark, f"{tmp_path}/both", str(out_dir))
    assert set(out_dir.rglob("*")) == paths_before
    null_id_df = snapshots.read(spark, f"{out_dir}/responses_without_id").select(
        "delivery_id"
    )
    assert Counter(collect_rows(null_id_df)) == {
        (r["delivery_id"],): 1 for r in rows if r["id"] is None
    }


def test_scaler_resumes_mid_month_and_does_not_require_historical_data(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    out_dir = f"{tmp_path}/scaler"
    write_table(data_dir, "train_raw", [make_respondent(1, online_boarding=None)])
    january = [
        make_delivery(
            1, 5, "2025-01-31 23:59", online_boarding=None, inflight_wifi_service=1
        )
    ]
    february = [
        make_delivery(n, 5, f"2025-02-0{n - 1} 00:00", online_boarding=n)
        for n in (2, 3, 4)
    ]
    april = [make_delivery(9, None, "2025-04-01 00:00", online_boarding=0)]

    for i, rows in enumerate([january + february[:1], february, []]):
        write_feed_file(data_dir, f"part-{i}", rows)
        stats_df = ingest.incremental_scaler_update(spark, data_dir, out_dir)
        assert_matches_statement(stats_df, "incremental_scaler_update", data_dir)

    for folder in (data_dir, f"{tmp_path}/april"):
        write_feed_file(folder, "part-april", april)
    stats_df = ingest.incremental_scaler_update(spark, f"{tmp_path}/april", out_dir)
    assert_matches_statement(stats_df, "incremental_scaler_update", data_dir)
    assert len(files.list_names(spark, f"{out_dir}/months")) == 3


def test_scaler_includes_late_arriving_file_for_earlier_month(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    out_dir = tmp_path / "scaler"
    write_table(data_dir, "train_raw", [make_respondent(1)])
    on_time = [
        make_delivery(1, 5, "2025-01-30 12:00"),
        make_delivery(2, 6, "2025-02-01 00:00"),
    ]
    write_feed_file(data_dir, "on-time", on_time)
    ingest.incremental_scaler_update(spark, data_dir, str(out_dir))
    february_state = (out_dir / "months" / "2025-02-01.json").read_text()

    write_feed_file(
        data_dir,
        "late",
        [make_delivery(3, 7, "2025-01-31 23:59", online_boarding=1), on_time[0]],
    )
    stats_df = ingest.incremental_scaler_update(spark, data_dir, str(out_dir))
    assert_matches_statement(stats_df, "incremental_scaler_update", data_dir)
    assert set(collect_rows(stats_df.select("n"))) == {(3,), (4,)}
    assert (out_dir / "months" / "2025-02-01.json").read_text() == february_state
