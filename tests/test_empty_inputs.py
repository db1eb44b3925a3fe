"""Every job runs on empty landed tables and returns a typed result."""

import pytest

from marketbars.jobs import all_jobs
from marketbars.schema import TABLE_SCHEMAS

JOBS = all_jobs()


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_folder, name):
    df = JOBS[name](spark, empty_folder)
    assert df.count() == 0
    assert len(df.columns) > 0
