"""Tests that each report matches its reference SQL query."""

import pytest

from paxlens.catalog import JOBS
from paxlens.plans import sql
from tests.support import assert_matches_statement


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_report_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_statement(JOBS[name](spark, data_dir), name, data_dir)
