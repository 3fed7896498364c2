"""Every job with a SQL statement, checked on the small tables full of nulls,
repeated rows and repeated keys."""

import os

import pytest

from starloom.plans import audits, changes, invoices, loads, reports, sql, star
from tests.compare import assert_same_rows

MODULES = [star, reports, audits, changes, loads, invoices]
JOBS = {name: getattr(m, name) for name in sql.names() for m in MODULES if hasattr(m, name)}


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_sql_on_odd_tables(spark, odd, job):
    assert_same_rows(JOBS[job](spark, odd), odd, sql.statement(job))
