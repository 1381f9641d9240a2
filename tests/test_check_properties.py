"""Each rule's count in the one-scan check run equals what its own check flags."""

from __future__ import annotations

import os

import pytest

from fxmart.plans import quality
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_suite_counts_equal_individual_checks(spark, name):
    folder = os.path.join(data_root(), name)
    suite = {(r["check_name"], r["column_name"]): r["failures"] for r in quality.staging_check_run(spark, folder).collect()}
    for r in quality.check_not_null(spark, folder).collect():
        assert suite[("not_null", r["column_name"])] == r["failures"]
    for r in quality.check_between(spark, folder).collect():
        assert suite[("between", r["column_name"])] == r["failures"]
    outside = {}
    for r in quality.check_accepted_values(spark, folder).collect():
        outside[r["column_name"]] = outside.get(r["column_name"], 0) + r["n"]
    for (check, column), failures in suite.items():
        if check == "accepted_values":
            assert failures == outside.get(column, 0)
    assert suite[("date_format", "date")] == quality.check_date_format(spark, folder).count()
