"""Return correlations on prices made up for the test, against a plain loop over all pairs."""

import datetime as dt
import math
import random
import statistics
from itertools import combinations

from marketbars.operators.correlation import return_correlations

BARS = "exchange_symbol string, event_date date, close_price double"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _plain(rows):
    closes = {}
    for symbol, day, price in rows:
        closes.setdefault(symbol, {})[day] = price
    for a, b in combinations(sorted(closes), 2):
        days = sorted(closes[a].keys() & closes[b].keys())
        if len(days) > 2:
            x, y = ([math.log(closes[s][q] / closes[s][p]) for p, q in zip(days, days[1:])] for s in (a, b))
            yield a, b, len(x), statistics.correlation(x, y)


def test_every_pair_across_blocks(spark):
    pick = random.Random(5)
    rows = [(f"S{i}", _day(d), pick.uniform(1, 9)) for i in range(23) for d in range(30) if pick.random() < 0.3 + i / 40]
    want = {(a, b): (n, c) for a, b, n, c in _plain(rows)}
    for size in (4, 200):
        got = return_correlations(spark.createDataFrame(rows, BARS), block_size=size).collect()
        assert len(got) == len(want)
        for r in got:
            n, correlation = want[r.symbol_a, r.symbol_b]
            assert r.returns == n and math.isclose(r.correlation, correlation, abs_tol=1e-9)


def test_closes_that_do_not_count_and_constant_returns(spark):
    up, flat, far = [1.0, 2.0, 3.0, 5.0], [7.0] * 4, [3.0, 1.0, 4.0]
    rows = [(s, _day(d), p) for s, prices in (("up", up), ("flat", flat), (" up", [2 * p for p in up])) for d, p in enumerate(prices)]
    rows += [("far", _day(d), p) for d, p in enumerate(far)]
    rows += [("far", _day(2), 4.0), (None, _day(0), 1.0), ("up", None, 1.0)]  # the repeated date has no close
    rows += [("odd", _day(d), p) for d, p in enumerate([float("nan"), float("inf"), 0.0, -1.0, None])]
    got = {(r.symbol_a, r.symbol_b): r.correlation for r in return_correlations(spark.createDataFrame(rows, BARS)).collect()}
    assert got.keys() == {(" up", "flat"), (" up", "up"), ("flat", "up")}
    assert got[" up", "flat"] is None and got["flat", "up"] is None and math.isclose(got[" up", "up"], 1.0)
