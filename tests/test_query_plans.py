"""Tests for the physical plan properties needed to scale to large inputs."""

import itertools
import re

import pytest

from paxlens.catalog import JOBS
from paxlens.operators import corrections
from paxlens.session import checkpoint
from paxlens.sources.tables import read_feed, read_raw
from tests.support import assert_matches_statement, get_physical_plan


@pytest.mark.parametrize(
    "name",
    ["features_v4", "respondent_rating_summary", "stratified_folds"],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Exchange|Python|lambda", get_physical_plan(JOBS[name](spark, sample_dir))
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(JOBS["booking_wifi_pivot"](spark, sample_dir))
    assert (
        "PushedFilters: [IsNotNull(ease_of_online_booking), In(inflight_wifi_service"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    ["compare_saved_models", "scores_by_route", "boosting_round_curve"],
)
def test_scoring_udf_is_evaluated_once(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop", plan)


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        corrections.get_latest_responses(read_feed(spark, sample_dir))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("limit", [10**6, 10])
def test_upsert_shuffles_target_only_for_large_feed(
    spark, sample_dir, monkeypatch, limit
):
    plans = []
    monkeypatch.setattr(corrections, "MAX_BROADCAST_IDS", limit)
    monkeypatch.setattr(
        corrections,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    target_df = corrections.init_merged_table(read_raw(session, sample_dir, "train"))
    merged_df = corrections.upsert_feed(target_df, read_feed(session, sample_dir))
    # Find the first join or shuffle downstream of each scan of the target table.
    pattern = r"BroadcastHashJoin|Exchange hash|FileScan parquet \[id"
    nodes = re.findall(pattern, "".join(plans) + get_physical_plan(merged_df))
    consumers = [
        parent
        for parent, node in itertools.pairwise(nodes)
        if node.startswith("FileScan")
    ]
    assert consumers == (["BroadcastHashJoin"] * 2 if limit > 10 else ["Exchange hash"])
    assert_matches_statement(
        merged_df.drop(*corrections.REVISION_COLUMNS), "upsert_responses", sample_dir
    )


def test_sampling_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(JOBS["sample_respondents"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
