"""Tests for cross-partition running totals, positions and percentiles against Python references."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from paxlens.operators import ordering
from tests.support import assert_same_rows

GROUP_SIZES = {
    "hot": 900,
    None: 500,
    "pair": 2,
    **{f"single {i}": 1 for i in range(30)},
}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    return {
        key: [
            (value, rng.randint(1, 9)) for value in rng.sample(range(-5000, 5000), size)
        ]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture(scope="module")
def frame(spark, groups):
    rows = [(key, *row) for key, members in groups.items() for row in members]
    return spark.createDataFrame(rows, "key string, value long, weight long")


def test_hot_key_is_split_across_partitions(frame):
    sizes = (
        ordering.range_partition_and_sort(frame, ["key"], ["value"])
        .groupBy("key", ordering.SLICE_COLUMN)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < GROUP_SIZES["hot"] / 3


def test_running_totals(frame, groups):
    expected = []
    for key, members in groups.items():
        rows_desc = sorted(members, reverse=True)
        prefix_sums = list(
            itertools.accumulate((weight for _, weight in rows_desc), initial=0)
        )
        expected += [
            (key, *row, acc, prefix_sums[-1])
            for row, acc in zip(rows_desc, prefix_sums)
        ]
    totals_df = ordering.with_running_totals(
        frame, ["key"], [desc("value")], ["weight"]
    )
    assert_same_rows(totals_df, expected)


def test_positions(frame, groups):
    expected = [
        (key, *row, position, len(members))
        for key, members in groups.items()
        for position, row in enumerate(sorted(members))
    ]
    assert_same_rows(ordering.with_positions(frame, ["key"], ["value"]), expected)


def test_find_keys_at_ranks_handles_clustered_and_extreme_keys(spark):
    rng = random.Random(3)
    keys = [
        -(2**63),
        2**63 - 1,
        *range(-40, 9000),
        *rng.sample(range(2**40, 2**40 + 10**6), 99),
    ]
    by_group = {
        group: sorted(key for key in keys if (key % 3 == 0) == group)
        for group in (False, True)
    }

    def get_ranks(size):
        return [0, 1, 2, size // 2, size - 20, size - 1]

    df = spark.createDataFrame([(key,) for key in keys], "id long")
    actual = ordering.find_keys_at_ranks(df, expr("id % 3 = 0"), "id", get_ranks)
    assert sorted(actual) == [
        (g, ids[rank]) for g, ids in by_group.items() for rank in get_ranks(len(ids))
    ]


def test_weighted_percentiles(frame, groups):
    percents = [0, 5, 50, 75, 100]
    expected = [
        (key, *np.percentile(np.repeat(*zip(*members)), percents).tolist())
        for key, members in groups.items()
    ]
    ranked_df = ordering.rank_distinct_values(frame, ["key"], weight="weight")
    assert_same_rows(
        ranked_df.groupBy("key").agg(*map(ordering.percentile, percents)), expected
    )


def test_empty_input_returns_empty_output(frame):
    assert ordering.with_running_totals(
        frame.limit(0), [], ["value"], ["weight"]
    ).isEmpty()
    assert ordering.with_positions(frame.limit(0), [], ["value"]).isEmpty()
