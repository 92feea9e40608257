"""Tests for tree scoring and evaluation metrics against brute-force references."""

import random
import re

import numpy as np
import pytest

from paxlens.functions import frames
from paxlens.models import ensemble
from paxlens.models.ensemble import TreeEnsemble
from paxlens.operators import evaluation
from paxlens.plans import assessment
from paxlens.sources import snapshots
from paxlens.sources.tables import read_features, read_saved_model
from paxlens.versions import V1_0, V2_1, V3_0, VERSIONS, ModelInput, ModelVersion
from tests import brute_force, made_up
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

OUTCOMES_SCHEMA = "margin double, positives long, negatives long"


@pytest.mark.parametrize("version", VERSIONS.values(), ids=VERSIONS)
def test_margins_match_reference_tree_traversal(spark, awkward_dir, version):
    model = read_saved_model(spark, awkward_dir, version)
    df = read_features(spark, awkward_dir, "train", version.view)
    trees = brute_force.read_trees(awkward_dir, version)
    expected = brute_force.margins(trees, brute_force.model_inputs(df, model.names))
    actual = sorted(collect_rows(df.select("id", model.margin())))
    assert [margin for _, margin in actual] == list(expected)


def test_rejects_missing_malformed_and_oversized_models(
    spark, awkward_dir, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="v9.0"):
        read_saved_model(
            spark, awkward_dir, ModelVersion("v9.0", 4, V3_0.features, V3_0.space)
        )
    cyclic_node = {
        "feature": "x",
        "threshold": 1.0,
        "null_left": True,
        "left_node": 0,
        "right_node": 0,
    }
    records = [{"tree_no": 1, "nodes": [cyclic_node]}]
    with pytest.raises(ValueError, match="not an input"):
        TreeEnsemble.from_records([ModelInput("y")], records)
    with pytest.raises(ValueError, match="twice"):
        TreeEnsemble.from_records([ModelInput("x")], records).margin()
    monkeypatch.setattr(ensemble, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="at most"):
        read_saved_model(spark, awkward_dir, V3_0)


def test_stored_scores_are_overwritten_per_version(spark, awkward_dir, tmp_path):
    v2_scores = collect_rows(
        assessment.score_respondents(spark, awkward_dir, str(tmp_path), V2_1)
    )
    for _ in range(2):
        v3_scores = collect_rows(
            assessment.score_respondents(spark, awkward_dir, str(tmp_path))
        )
    assert_same_rows(snapshots.read(spark, f"{tmp_path}/v3.0/scores"), v3_scores)
    assert_same_rows(snapshots.read(spark, f"{tmp_path}/v2.1/scores"), v2_scores)


def test_auc_handles_skewed_groups_tied_margins_and_missing_class(spark):
    rng = random.Random(1)
    groups = {
        "hot": [
            (rng.choice([0.0, -0.0, rng.gauss()]), rng.randint(0, 1))
            for _ in range(900)
        ],
        None: [
            (1 + rng.randint(0, 99) * 2.0**-52, rng.randint(0, 1)) for _ in range(300)
        ],
        "all tied": [(2.0, 0), (2.0, 1)],
        "one class": [(1.0, 1), (2.0, 1)],
    }
    rows = [
        (key, margin, y, 1 - y)
        for key, members in groups.items()
        for margin, y in members
    ]
    outcomes = spark.createDataFrame(rows, f"key string, {OUTCOMES_SCHEMA}")
    expected = [
        (key, brute_force.auc(*list(zip(*pairs))[::-1]))
        for key, pairs in groups.items()
    ]
    assert_same_rows(
        evaluation.ranking_summary(outcomes, ["key"]).select("key", "auc"), expected
    )


def test_large_counts_do_not_overflow(spark):
    count = 10**12
    outcomes = spark.createDataFrame(
        [(-1.0, count, 3 * count), (1.0, 3 * count, count)], OUTCOMES_SCHEMA
    )
    assert_same_rows(evaluation.score_report(outcomes), [(*[0.75] * 5, 8 * count)])


def test_class_with_no_predictions_scores_zero(spark):
    outcomes = spark.createDataFrame([(0.0, 1, 0), (-1.0, 0, 3)], OUTCOMES_SCHEMA)
    assert_same_rows(
        evaluation.class_report(outcomes),
        [
            ("0", 0.75, 1.0, 6 / 7, 3),
            ("1", 0.0, 0.0, 0.0, 1),
            ("macro avg", 0.375, 0.5, 3 / 7, 4),
            ("weighted avg", 0.5625, 0.75, 9 / 14, 4),
        ],
    )


def test_roc_drops_redundant_intermediate_points(spark):
    steps = [(1, 0), (1, 0), (1, 0), (2, 0), (0, 1), (0, 1), (0, 1)]
    outcomes = spark.createDataFrame(
        [(-float(i), *s) for i, s in enumerate(steps)], OUTCOMES_SCHEMA
    )
    assert_same_rows(
        evaluation.roc_points(outcomes).select(
            "false_positives", "true_positives", "threshold"
        ),
        [(0, 0, None), (0, 1, 0.0), (0, 3, -2.0), (0, 5, -3.0), (3, 5, -6.0)],
    )


def test_reports_emit_placeholder_rows_for_empty_split(spark, tmp_path):
    made_up.write_table(tmp_path, "train_raw", [made_up.make_respondent(1)])
    made_up.write_table(tmp_path, "test_raw", [])
    made_up.write_models(tmp_path)
    assert collect_rows(assessment.roc_curve(spark, str(tmp_path))) == [
        (0, 0, None, None, None)
    ]
    confusion_df = assessment.confusion_matrix(spark, str(tmp_path)).where(
        "split = 'test'"
    )
    assert collect_rows(confusion_df.select("n", "percent")) == [(0, None)] * 4
    assert ("test", 0, 0, 0, None) in collect_rows(
        assessment.exact_roc_auc(spark, str(tmp_path))
    )


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_approx_roc_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = read_features(spark, data_dir, "train", V1_0.view)
    margin = read_saved_model(spark, data_dir, V1_0).margin().alias("margin")
    scored = df.select("satisfied", margin).toPandas()
    counts = scored.groupby(["margin", "satisfied"]).size().unstack(fill_value=0)[::-1]
    fpr, tpr = (
        np.append(0, counts[label].cumsum() / counts[label].sum()) for label in (0, 1)
    )

    curve = (
        assessment.approx_roc_curve(spark, data_dir)
        .toPandas()
        .sort_values("fpr_percent")
    )
    assert list(curve.fpr_percent) == list(range(101))
    assert curve.tpr.is_monotonic_increasing and set(curve.n) == {len(scored)}
    assert list(curve.auc) == pytest.approx([np.trapezoid(tpr, fpr)] * 101, abs=0.0004)
    for percent, actual_tpr in enumerate(curve.tpr):
        low, high = (
            tpr[fpr <= percent / 100 + tol].max(initial=0) for tol in (-0.001, 0.001)
        )
        assert low - 0.001 <= actual_tpr <= high + 0.001


def test_approx_roc_is_null_for_single_class(spark):
    scored = spark.range(10).selectExpr("1L AS satisfied", "double(id) AS margin")
    assert_same_rows(
        evaluation.sketched_roc(scored), [(k, None, None, 10) for k in range(101)]
    )


def test_partial_sums_aggregate_one_chunk_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_PORTION", 200)
    df = spark.range(0, 500, 1, 1).selectExpr(
        "nullif(id % 2, 0) AS key", "1 AS n", "0.5D AS x"
    )
    expected = [(key, n, n / 2) for key in (None, 1) for n in (100, 100, 50)]
    assert_same_rows(frames.partial_sums(df, ["key"], ["n", "x"]), expected)


def test_model_comparison_bounds_margins_per_task(spark, awkward_dir, monkeypatch):
    n_rows = sum(
        read_features(spark, awkward_dir, split, 1).count()
        for split in ("train", "test")
    )
    n_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        evaluation, "OUTCOMES_PER_TASK", n_rows * len(VERSIONS) / (n_tasks - 0.5)
    )
    report = assessment.compare_saved_models(spark, awkward_dir)
    plan = get_physical_plan(report)
    assert re.findall(r"Exchange \w+\(.*margin.*, (\d+)\)", plan) == [str(n_tasks)] * 2
    scoring_stage = plan.partition("ArrowEvalPython")[0].rpartition("Exchange")[2]
    assert "Aggregate" not in scoring_stage
    assert_matches_statement(report, "compare_saved_models", awkward_dir)
