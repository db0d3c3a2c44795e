"""Every job that has a SQL statement returns the same rows at sf0.01."""

import pytest

from gridlens.plans import jobs, reference_sql
from tests.compare import assert_same, duck

STATEMENTS = reference_sql()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sf001, con, name):
    df = jobs()[name](spark, sf001)
    assert_same(df, con, STATEMENTS[name])
