"""Tests for intervention effects and paired AUC comparisons against brute-force references."""

import itertools
import re

import numpy as np
import pandas as pd
from pyspark.sql.functions import lit

from paxlens.operators.views import feature_view
from paxlens.plans import decisions
from paxlens.sources.tables import read_cleaned, read_saved_model
from paxlens.versions import V3_0, VERSIONS
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan


def _margins(cleaned_df, data_dir, version):
    names = read_saved_model(cleaned_df.sparkSession, data_dir, version).names
    inputs = brute_force.model_inputs(
        feature_view(cleaned_df, version.view, ["id"]), names
    )
    return brute_force.margins(brute_force.read_trees(data_dir, version), inputs)


def test_interventions_are_applied_independently(spark, awkward_dir):
    cleaned_df = read_cleaned(spark, awkward_dir, "train")
    pdf = cleaned_df.toPandas().sort_values("id")
    before = _margins(cleaned_df, awkward_dir, V3_0)
    expected = []
    for feature in decisions.INTERVENTIONS:
        if feature == "class":
            improved_df = cleaned_df.withColumn(feature, lit("Business"))
            changed = pdf[feature] != "Business"
        else:
            improved_df = cleaned_df.replace([1, 2, 3, 4], [2, 3, 4, 5], feature)
            changed = pdf[feature].between(1, 4)
        after = _margins(improved_df, awkward_dir, V3_0)
        uplift = 1 / (1 + np.exp(-after)) - 1 / (1 + np.exp(-before))
        for group in (0, 1):
            mask = (pdf.is_personal_travel == group).to_numpy()
            flips = [
                np.sum(np.sign(1 * (after > 0) - (before > 0))[mask] == sign)
                for sign in (1, -1)
            ]
            expected.append(
                (
                    feature,
                    group,
                    mask.sum(),
                    changed[mask].sum(),
                    uplift[mask].mean(),
                    *flips,
                )
            )
    ranked = pd.DataFrame(
        sorted(expected, key=lambda row: (-round(row[4], 13), row[0]))
    )
    ranked["place"] = ranked.groupby(1).cumcount() + 1
    actual_df = decisions.service_improvement_effects(spark, awkward_dir)
    assert_same_rows(actual_df, list(ranked.itertuples(index=False)))
    assert len(ranked) == 22


def test_auc_differences_match_pairwise_reference(spark, awkward_dir):
    test_df = read_cleaned(spark, awkward_dir, "test")
    positive = test_df.toPandas().sort_values("id").satisfied.to_numpy() == 1
    margins = {
        name: _margins(test_df, awkward_dir, version)
        for name, version in VERSIONS.items()
    }
    concordance = {
        name: np.sign(m[positive, None] - m[~positive]) / 2
        for name, m in margins.items()
    }
    expected = []
    for a, b in itertools.combinations(sorted(concordance), 2):
        diff = concordance[b] - concordance[a]
        placement_diffs = diff.mean(axis=0), diff.mean(axis=1)
        std_error = np.sqrt(
            sum(values.var(ddof=1) / len(values) for values in placement_diffs)
        )
        expected.append(
            (a, b, diff.mean(), std_error, abs(diff.mean()) > 1.96 * std_error)
        )
    assert_same_rows(decisions.version_auc_significance(spark, awkward_dir), expected)


def test_auc_comparison_does_not_broadcast_respondents_or_margins(spark, awkward_dir):
    plan = get_physical_plan(decisions.version_auc_significance(spark, awkward_dir))
    assert re.findall(r"(\w+Join) \[model", plan) == ["SortMergeJoin"]
    assert re.findall(r"Join \[.*_part.*(Build\w+)", plan) == ["BuildRight"]
