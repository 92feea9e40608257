"""Brute-force checks for Shapley values, partial dependence and permutation importance."""

import itertools
from functools import cache

import numpy as np
import pandas as pd
import pytest
from paxlens.operators import scoring
from paxlens.sources.tables import read_features, read_saved_model
from paxlens.versions import V1_1, VERSIONS
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir"]


@cache
def _trees_and_inputs(spark, data_dir, version_name, split="train"):
    version = VERSIONS[version_name]
    names = read_saved_model(spark, data_dir, version).names
    inputs = brute_force.model_inputs(
        read_features(spark, data_dir, split, version.view), names
    )
    return brute_force.read_trees(data_dir, version), inputs


@cache
def _exact_shapley_values(spark, data_dir, version_name):
    trees, inputs = _trees_and_inputs(spark, data_dir, version_name)
    return brute_force.shapley_values(trees, inputs, inputs)


def _rank_features(values):
    """Return (feature, mean absolute value) pairs, largest value first, breaking ties by name."""
    return sorted(
        values.abs().mean().items(), key=lambda item: (-round(item[1], 12), item[0])
    )


def _partial_dependence_curves(trees, inputs, features):
    return [
        (
            name,
            point,
            value,
            np.mean(brute_force.probabilities(trees, {**inputs, name: value})),
        )
        for name in features
        for point, value in enumerate(brute_force.grid(inputs[name], 100))
    ]


def test_duplicate_rows_are_aggregated_even_for_wide_models(spark, sample_dir):
    model = read_saved_model(spark, sample_dir, V1_1)
    df = read_features(spark, sample_dir, "test", V1_1.view)
    weighted_df = scoring.weighted_feature_rows(df.union(df).union(df), model)
    expected_df = (
        df.groupBy(*model.columns).count().selectExpr(*model.columns, "3 * count")
    )
    assert not scoring.is_compact(model)
    assert_same_rows(weighted_df, collect_rows(expected_df))
