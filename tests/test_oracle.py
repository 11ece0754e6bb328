"""Each analysis with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from aurum import jobs
from aurum.oracle import oracle_queries
from tests.conftest import data_root
from tests.helpers import duck_rows, same_rows

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    result = getattr(jobs, name)(spark, path)
    got = [tuple(r) for r in result.collect()]
    cols, expected = duck_rows(oracle_queries()[name], path)
    assert result.columns == cols
    ok, why = same_rows(got, expected)
    assert ok, why
