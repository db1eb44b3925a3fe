"""Randomised config documents: every config job agrees with its DuckDB statement."""

import datetime as dt
import json
import random

import duckdb
import pytest

from marketbars.plans import alerting, configs, ingest
from marketbars.plans import sql
from marketbars.testing import diff_rows

SYMBOLS = ["AAA", "aaa", "AAA ", "X:BTCUSD", "Ünï", "B.C", "Q'R", "ZZ9"]


def _bound(rng):
    return rng.choice([150, 150.0, 1.5e2, 7.25, -3, "150", None, True, 0, 10**6])


def _doc(rng):
    doc = {}
    if rng.random() < 0.9:
        stocks = [rng.choice(SYMBOLS) for _ in range(rng.randint(0, 4))]
        if rng.random() < 0.2:
            stocks.append(rng.choice([5, None, True]))
        doc["stocks"] = stocks if rng.random() < 0.95 else "AAA"
    if rng.random() < 0.9:
        th = {}
        for sym in rng.sample(SYMBOLS, rng.randint(0, 4)):
            entry = {}
            if rng.random() < 0.85:
                entry["min"] = _bound(rng)
            if rng.random() < 0.8:
                entry["max"] = _bound(rng)
            th[sym] = entry if rng.random() < 0.95 else None
        doc["thresholds"] = th if rng.random() < 0.95 else [1]
    if rng.random() < 0.8:
        doc["send_to"] = rng.choice([[], ["a@x"], ["a@x", "b@y"], "a@x"])
    text = json.dumps(doc, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.1:
        text = text[: rng.randint(1, max(1, len(text) - 1))]
    return text


@pytest.fixture(scope="module")
def fuzz_folder(spark, tmp_path_factory):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        # made-up config versions for the test
        name = rng.choice(["desk", "Desk", "desk ", "crypto", "ünï"])
        rows.append((i, name, dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 9)),
                     _doc(rng)))
    folder = str(tmp_path_factory.mktemp("configs"))
    df = spark.createDataFrame(rows, "config_id BIGINT, config_name STRING, "
                                     "updated_at TIMESTAMP_NTZ, doc STRING")
    df.coalesce(1).write.parquet(f"{folder}/watch_configs.parquet")
    return folder


@pytest.mark.parametrize("job", [configs.threshold_table, configs.watchlist_table,
                                 configs.config_validation, configs.latest_config_versions,
                                 configs.config_diff, alerting.outbox_recipients,
                                 ingest.request_plan])
def test_config_jobs_agree_with_sql(spark, fuzz_folder, job):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW watch_configs AS SELECT * FROM "
            f"read_parquet('{fuzz_folder}/watch_configs.parquet')")
    got = job(spark, fuzz_folder)
    rel = con.sql(sql.load(job.__name__))
    msg = diff_rows(got.collect(), rel.fetchall())
    assert not msg, msg
