"""Every query with a plain-SQL statement of its result matches DuckDB on the samples."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import queries as Q
from ledgerline.plans.expected_sql import EXPECTED_SQL, ORDERED
from tests.compare import diff_rows, duckdb_rows
NAMES = sorted(n for n in EXPECTED_SQL if hasattr(Q, n))


def _check(spark, data_dir: str, name: str) -> None:
    df = getattr(Q, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, EXPECTED_SQL[name])
    assert df.columns == cols
    problems = diff_rows(df.collect(), expected, ordered=name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("name", NAMES)
def test_small_sample(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.skipif(not os.environ.get("LEDGERLINE_FULL_TESTS"), reason="set LEDGERLINE_FULL_TESTS=1 for sf0.01")
@pytest.mark.parametrize("name", NAMES)
def test_medium_sample(spark, medium_dir, name):
    _check(spark, medium_dir, name)
