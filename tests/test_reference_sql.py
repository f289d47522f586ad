"""Every report with a reference statement returns the statement's rows, on
the small table set and on the odd one (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from leadflow.plans import jobs, reports
from leadflow.reference_sql import QUERIES

from compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    spark.catalog.clearCache()
    # Writing jobs come first: the table-writing form of a job when there is one.
    job = getattr(jobs, f"{name}_table", None) or getattr(jobs, name, None) or getattr(reports, name)
    got = job(spark, data_dir)
    assert_same_rows(got, duckdb_result(data_dir, QUERIES[name]))
