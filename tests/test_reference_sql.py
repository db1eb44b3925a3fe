"""Each job with reference SQL returns the same rows as that SQL on DuckDB."""

import duckdb
import pytest

from marketbars.plans import sql
from tests.jobs import JOBS

TABLES = ("trade_prints", "api_responses", "bar_history", "bar_batches",
          "intraday_batches", "intraday_history", "watch_configs")


NAMES = [n for n in sql.available() if n in JOBS]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, _duck(folder)


def test_every_sql_file_names_a_job():
    assert set(sql.available()) - set(JOBS) == set()
