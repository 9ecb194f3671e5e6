"""Every job that has a plain-SQL statement returns the same rows as DuckDB running it."""

import pytest

from acqlens.plans import sql_names, sql_text
from tests.compare import assert_same_result
from tests.conftest import data_dir
from tests.jobs import JOBS

DATA_SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, name, data):
    job = JOBS[name]
    base = data_dir(data)
    assert_same_result(job(spark, base), sql_text(name), base)
