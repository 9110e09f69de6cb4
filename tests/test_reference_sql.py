"""Every job with reference SQL returns exactly what the SQL returns, on regular and odd data."""

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

from loadgate.plans import jobs

from _compare import duck, same_result

PAIRS = sorted(
    name[:-4].lower() for name in dir(jobs)
    if name.endswith("_SQL") and name != "SCHEMA_OUTCOMES_SQL" and hasattr(jobs, name[:-4].lower())
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_pairs_found():
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("name", PAIRS)
def test_job_matches_reference_sql(spark, folder, con, name):
    sql = getattr(jobs, name.upper() + "_SQL")
    ok, why = same_result(con, sql, getattr(jobs, name)(spark, folder))
    assert ok, why
