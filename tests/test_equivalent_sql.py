"""Every job that has equivalent SQL returns the same rows as that SQL."""

import pytest

import compare
from gaugeworks import jobs
from gaugeworks.operators import series_sql, stored_sql
from gaugeworks.plans import planning_sql

CASES = sorted(
    (name[: -len("_SQL")].lower(), sql)
    for module in (series_sql, stored_sql, planning_sql)
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and not name.startswith("_")
)


@pytest.fixture(scope="module")
def duck(small_tables):
    return compare.duck_connection(small_tables)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_equivalent_sql(spark, small_tables, duck, job, sql):
    assert compare.diff(getattr(jobs, job)(spark, small_tables), duck, sql) is None
