"""Each job with a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from sql_compare import compare

from triplake.plans import jobs
from triplake.plans.reference_sql import REFERENCE_SQL

JOB = {"parse_flag": jobs.parse_flag_job}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    if not os.path.exists(os.path.join(folder, "trip_messages.parquet")):
        pytest.skip("no trip tables")
    fn = JOB.get(name) or getattr(jobs, name)
    extra, missing = compare(fn(spark, folder), folder, REFERENCE_SQL[name])
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
