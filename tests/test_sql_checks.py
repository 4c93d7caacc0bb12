"""Every job with reference SQL returns the rows that SQL states (DuckDB, sf0.01)."""

from __future__ import annotations

import os

import pytest

from sweepforge.plans.catalog import JOBS
from sweepforge.plans.oracles import ORACLES

from .compare import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, sf01, name):
    _check(spark, sf01, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql_on_odd_rows(spark, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    _check(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), name)


def _check(spark, root, name):
    df = JOBS[name](spark, root)
    rows = df.collect()
    con = duck(root)
    res = con.execute(ORACLES[name])
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert cols == df.columns, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(rows, expected, df.columns)
