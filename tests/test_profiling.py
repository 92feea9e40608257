"""Tests for histogram and association edge cases, sketch error bounds and the full EDA report."""

import numpy as np
import pandas as pd
import pytest
from paxlens.plans import assessment, exploration, features, report
from paxlens.sources import snapshots
from tests import made_up
from tests.support import assert_matches_statement, assert_same_rows, collect_rows


def _values_frame(spark, *values):
    return spark.createDataFrame(
        [(value, 1) for value in values], "x long, satisfied long"
    )


@pytest.mark.parametrize("slope", [0.1, -3.3])
def test_perfect_correlation_stays_in_range_and_empty_split_is_reported(
    spark, tmp_path, slope
):
    rows = [
        made_up.make_respondent(
            n, departure_delay_in_minutes=n, arrival_delay_in_minutes=slope * n
        )
        for n in (0, 1, 4, 9, 16, 25, 36)
    ]
    made_up.write_table(tmp_path, "train_raw", rows)
    made_up.write_table(tmp_path, "test_raw", [])
    made_up.write_models(tmp_path)
    test_row, train_row = sorted(
        collect_rows(exploration.delay_correlation(spark, str(tmp_path)))
    )
    assert (
        test_row == ("test", 0, None) and 1 - 1e-12 < train_row[2] * np.sign(slope) <= 1
    )
    job = (
        assessment.compare_saved_models
        if slope > 0
        else assessment.boosting_round_curve
    )
    split_counts_df = job(spark, str(tmp_path)).groupBy("split").count()
    assert_same_rows(split_counts_df, [("test", 5), ("train", 5)])


def test_report_stores_every_section(spark, awkward_dir, tmp_path):
    section_sizes = collect_rows(report.eda_report(spark, awkward_dir, str(tmp_path)))
    assert len(section_sizes) == 17
    for section, n_rows, n_columns in section_sizes:
        section_df = snapshots.read(spark, f"{tmp_path}/{section}")
        assert (section_df.count(), len(section_df.columns)) == (n_rows, n_columns)
        assert_matches_statement(section_df, section, awkward_dir)
    uniqueness_df = snapshots.read(spark, f"{tmp_path}/split_id_uniqueness").select(
        "table_name", "is_unique"
    )
    assert_same_rows(uniqueness_df, [("train_raw", True), ("test_raw", True)])
