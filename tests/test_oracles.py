"""Every job with expected-result SQL must return the same bag of rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from spark_marts import jobs, oracles
from tests.compare import assert_same_bag, duck_rows
from tests.conftest import data_root

NAMES = sorted(oracles.all_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    result = getattr(jobs, name)(spark, path)
    cols, expected = duck_rows(oracles.sql_for(name), path)
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols], name
    assert_same_bag(result.collect(), expected, f"{name} on {folder}")
