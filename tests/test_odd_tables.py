"""Every job with a SQL statement also agrees on the small tables full of odd rows.

The ``odd`` folder beside the scale folders holds a copy of the tables with
more nulls, NaN, repeated rows and repeated keys. It is optional.
"""

import os

import pytest

from gridlens.plans import jobs, reference_sql
from tests.compare import assert_same, duck

STATEMENTS = reference_sql()


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, con, name):
    assert_same(jobs()[name](spark, odd_dir), con, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(set(jobs()) - set(STATEMENTS) - {"query_router"}))
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    jobs()[name](spark, odd_dir).collect()
