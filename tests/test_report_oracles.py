"""Each job that has expected-result SQL, compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import importlib.resources

import pytest

from churnlens.plans import approximate, churn, quality, reports, snapshots

from .compare import assert_same_rows
from .conftest import duck_views

SQL_DIR = importlib.resources.files("churnlens.plans") / "sql"
JOB_MODULES = (reports, quality, churn, approximate, snapshots)


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


REPORT_SQL = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql") and _job(p.name[:-4]))


@pytest.mark.parametrize("name", REPORT_SQL)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_sql(spark, name, tables, request):
    location = request.getfixturevalue(tables)
    result = _job(name)(spark, location)
    columns = result.columns
    got = result.collect()
    con = duck_views(location)
    expected = con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    assert [d[0] for d in con.description] == columns
    assert_same_rows(got, expected, columns)
