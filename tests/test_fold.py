"""The one-pass fold over ordered runs equals loading the runs one by one."""

import datetime as dt
import random

import pytest

from marketbars.operators import merge as M
from marketbars.schema import BAR_COLUMNS, BAR_SCHEMA, BATCH_SCHEMA
from marketbars.testing import diff_rows
from tests.replay import replay

SYMBOLS = ["AAA", "BBB", None]
DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)] + [None]


def random_rows(rng, n, stamp):
    rows = []
    for _ in range(n):
        close = rng.choice([None, float("nan"), float(rng.randint(1, 9))])
        rows.append(dict(aud_ins_dttm=stamp, exchange_symbol=rng.choice(SYMBOLS),
                         event_date=rng.choice(DAYS), trading_volume=rng.randint(0, 3),
                         volume_weighted_average_price=1.0, open_price=1.0, close_price=close,
                         highest_price=None, lowest_price=2.0, number_of_transactions=1))
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_fold_equals_sequential_loads(spark, seed):
    rng = random.Random(seed)
    target = random_rows(rng, rng.randint(0, 8), dt.datetime(2023, 12, 31))
    runs = {}
    for i in range(rng.randint(1, 4)):
        run = dt.date(2024, 2, 1 + i)
        runs[run] = [dict(r, run_date=run) for r in
                     random_rows(rng, rng.randint(0, 8), dt.datetime(2024, 2, 1 + i))]
    want, audit = replay(target, runs)
    t_df = spark.createDataFrame([tuple(r[c] for c in BAR_COLUMNS) for r in target], BAR_SCHEMA)
    s_rows = [tuple(r[c] for c in BATCH_SCHEMA.names) for rs in runs.values() for r in rs]
    s_df = spark.createDataFrame(s_rows, BATCH_SCHEMA)
    got = M.apply_runs(t_df, s_df).collect()
    msg = diff_rows([tuple(r) for r in got], [tuple(r[c] for c in BAR_COLUMNS) for r in want])
    assert not msg, msg
    plan = M.plan_runs(t_df, s_df)
    counts = {r.run_date: r for r in M.run_counts(t_df, s_df, plan).collect()}
    for a in audit:
        if a["batch_rows"] == 0:
            continue
        c = counts[a["run_date"]]
        assert (c.batch_rows, c.inserted, c.updated, c.kept, c.rejected) == (
            a["batch_rows"], a["inserted"], a["updated"], a["kept"], a["rejected"])


def _unique_rows(rng, keys, stamp):
    rows = []
    for sym, day in keys:
        rows.append(dict(aud_ins_dttm=stamp, exchange_symbol=sym, event_date=day,
                         trading_volume=rng.randint(0, 9), volume_weighted_average_price=1.0,
                         open_price=1.0, close_price=float(rng.randint(1, 9)),
                         highest_price=2.0, lowest_price=0.5, number_of_transactions=1))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_upsert_laws_with_unique_keys(spark, seed):
    rng = random.Random(100 + seed)
    universe = [(s, d) for s in ("AAA", "BBB", "CCC") for d in DAYS[:3]]
    t_keys = rng.sample(universe, rng.randint(0, len(universe)))
    s_keys = rng.sample(universe, rng.randint(0, len(universe)))
    to_df = (lambda rows: spark.createDataFrame(
        [tuple(r[c] for c in BAR_COLUMNS) for r in rows], BAR_SCHEMA))
    target = to_df(_unique_rows(rng, t_keys, dt.datetime(2024, 1, 1)))
    staging = to_df(_unique_rows(rng, s_keys, dt.datetime(2024, 2, 1)))
    once = M.apply_runs(target, staging, run_col=None)
    twice = M.apply_runs(once, staging, run_col=None)
    assert not diff_rows(once.collect(), twice.collect())               # idempotent
    keys = {(r.exchange_symbol, r.event_date) for r in once.collect()}
    assert keys == set(t_keys) | set(s_keys)                              # key union
    updated = M.update_matched(target, staging)
    untouched = target.join(staging.select("exchange_symbol", "event_date"),
                            ["exchange_symbol", "event_date"], "left_anti")
    inserted = M.insert_missing(target, staging)
    parts = updated.unionByName(untouched).unionByName(inserted)
    assert not diff_rows(once.collect(), parts.collect())                 # J3 = J1 + J2 + rest
