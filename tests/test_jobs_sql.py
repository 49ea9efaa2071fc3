"""Every job that SQL can state gives the same rows as its DuckDB statement."""

import pytest

from termjury import jobs
from termjury.jobs_sql import JOB_SQL
from tests.compare import compare, duck
from tests.conftest import data_dir

JOB_FUNCTIONS = {
    "fan_out_models": jobs.fan_out_models_job,
    "select_models": jobs.select_models_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    job = JOB_FUNCTIONS.get(name) or getattr(jobs, name)
    assert compare(job(spark, folder), duck(folder), JOB_SQL[name]) == []
