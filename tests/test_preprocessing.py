"""Tests for scaling and one-hot encoding."""

import json
from functools import reduce

import numpy as np
import pytest
from pyspark.errors import PySparkException

from paxlens.operators.preprocessing import Moments, OneHotEncoder, Preprocessor
from paxlens.versions import FeatureSet
from tests.support import assert_same_rows, collect_rows

SCHEMA = "varied double, constant long, empty long, one string, two long, three string, flag long"
FEATURES = FeatureSet(
    ("varied", "constant", "empty"), ("one", "two", "three"), ("flag",)
)


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        (-3.0, 5, None, "x", 10, "b", 1),
        (1.0, 5, None, "x", 9, "", 0),
        (None, 5, None, None, 9, "B", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def fitted(train):
    return Preprocessor.fit(train, FEATURES)


@pytest.fixture(scope="module")
def newcomer(spark):
    return spark.createDataFrame([(5.0, 7, 3, "x", 11, "c", 0)], SCHEMA)


def test_vector_orders_scaled_then_one_hot_then_passthrough_features(train, fitted):
    indicators = ["one (x)", "two (10)", "three ()", "three (B)", "three (b)"]
    assert fitted.names == ["varied", "constant", "empty", *indicators, "flag"]
    assert_same_rows(
        train.select(fitted.vector()),
        [
            ([-1.0, 0.0, None, 1, 1, 0, 0, 1, 1],),
            ([1.0, 0.0, None, 1, 0, 1, 0, 0, 0],),
            ([None, 0.0, None, 0, 0, 0, 1, 0, 1],),
        ],
    )


def test_unseen_categories_encode_as_zeros_and_are_reported(fitted, newcomer):
    encoded_df = newcomer.select(fitted.vector(), fitted.encoder.n_unseen())
    assert collect_rows(encoded_df) == [([3.0, 2.0, None, 1, 0, 0, 0, 0, 0], 2)]
    assert_same_rows(
        fitted.encoder.unseen_values(newcomer), [("two", "11", 1), ("three", "c", 1)]
    )


def test_strict_encoding_rejects_unseen_category_but_allows_null(
    train, fitted, newcomer
):
    assert len(train.select(fitted.encoder.indicators(strict=True)).collect()) == 3
    with pytest.raises(PySparkException, match="unseen level"):
        newcomer.select(fitted.encoder.indicators(strict=True)).collect()


def test_high_cardinality_column_is_rejected_not_truncated(train):
    with pytest.raises(ValueError, match="levels"):
        OneHotEncoder.fit(train, ["three"], max_levels=2)


def test_preprocessor_json_round_trip(fitted):
    assert Preprocessor.from_dict(json.loads(json.dumps(fitted.to_dict()))) == fitted


def test_merged_moments_are_numerically_stable_for_large_mean():
    values = 1e9 + np.random.default_rng(3).normal(size=1000)
    partials = [
        Moments(len(p), p.mean(), p.var()) for p in np.split(values, [1, 10, 600])
    ]
    merged = reduce(Moments.merge, [Moments(), *partials, Moments()])
    assert merged == pytest.approx((1000, values.mean(), values.var()), rel=1e-6)


def test_constant_feature_keeps_unit_scale_despite_rounding_error():
    partials = [Moments(n, sum(np.full(n, 10 / 3)) / n, 0.0) for n in (1, 700)]
    assert partials[0].mean != partials[1].mean
    assert Moments.merge(*partials).scale == 1.0
