"""Randomised hourly batches: intraday jobs agree with their DuckDB statements."""

import datetime as dt
import math
import random

import duckdb
import pytest

from marketbars.plans import loads, serde, sql
from marketbars.schema import BAR_SCHEMA, TABLE_SCHEMAS
from marketbars.testing import diff_rows


@pytest.fixture(scope="module")
def fuzz_folder(spark, tmp_path_factory):
    rng = random.Random(2)
    rows = []
    for run_day in (20, 21, 22, 23):
        run = dt.date(2024, 6, run_day)
        stamp = dt.datetime(2024, 6, run_day, 23, 50)
        keys = {(rng.choice(["AAA", "BBB"]),
                 dt.datetime(2024, 6, run_day - rng.randint(0, 1), rng.randint(14, 20)))
                for _ in range(rng.randint(3, 12))}
        for sym, hour in sorted(keys):
            # made-up hourly bars for the test
            def num():
                return rng.choice([None, 1.0, 2.0, 3.5, math.nan])
            rows.append((run, stamp, sym, hour, rng.choice([None, 0, 10, 25]), num(), num(),
                         num(), num(), num(), rng.choice([None, 1, 4])))
    folder = str(tmp_path_factory.mktemp("intraday"))
    spark.createDataFrame(rows, TABLE_SCHEMAS["intraday_batches"]).coalesce(1).write.parquet(
        f"{folder}/intraday_batches.parquet")
    spark.createDataFrame([], BAR_SCHEMA).write.parquet(f"{folder}/bar_history.parquet")
    return folder


@pytest.mark.parametrize("job", [loads.upsert_intraday_bars, loads.intraday_to_daily_bars,
                                 serde.union_batches])
def test_intraday_jobs_agree_with_sql(spark, fuzz_folder, job):
    con = duckdb.connect()
    for t in ("intraday_batches", "bar_history"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{fuzz_folder}/{t}.parquet')")
    got = job(spark, fuzz_folder)
    rel = con.sql(sql.load(job.__name__))
    msg = diff_rows(got.collect(), rel.fetchall())
    assert not msg, msg
