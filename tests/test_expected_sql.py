"""Every query with expected-result SQL gives the same rows as DuckDB running it,
on the smallest tables and on the odd tables (nulls, repeats, dirty text)."""

import pytest
from compare import assert_same
from jobs import JOBS

from curbwise.plans.expected_sql import available, expected_sql

NAMES = sorted(n for n in available() if n in JOBS)


def test_every_expected_sql_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_tiny(spark, tiny_dir, name):
    assert_same(JOBS[name](spark, tiny_dir), expected_sql(name), tiny_dir)


@pytest.mark.parametrize("name", NAMES)
def test_odd(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), expected_sql(name), odd_dir)
