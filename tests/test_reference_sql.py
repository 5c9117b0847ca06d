"""Every job against its DuckDB reference SQL, on landed test tables."""

import os

import pytest

from tests.compare import duck, same_rows
from tillsight.plans import jobs, reference_sql

QUERIES = sorted(reference_sql.by_query())


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_dirs(), ids=lambda d: os.path.basename(d))
def tables(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, tables, name):
    data_dir, con = tables
    expected = con.execute(reference_sql.by_query()[name]).fetchall()
    got = getattr(jobs, name)(spark, data_dir).collect()
    ok, msg = same_rows(got, expected)
    assert ok, f"{name}: {msg}"
