"""Physical plans: broadcasts, partition pruning, column pruning, no Python."""

import datetime as dt

from marketbars.operators.alerts import floor_breaches
from marketbars.plans import alerting, loads


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_join_broadcasts_thresholds(spark, small):
    assert "BroadcastHashJoin" in plan_text(alerting.price_alerts(spark, small))


def test_window_scan_prunes_partitions(spark, small):
    text = plan_text(loads.warehouse_scan(spark, small))
    assert "PartitionFilters: [" in text and "event_date" in text.split("PartitionFilters: [")[1]


def rows_joined(plan):
    """Rows that the joins of a plan have returned in all."""
    children = plan.children()
    own = plan.metrics().apply("numOutputRows").value() if "Join" in plan.nodeName() else 0
    return own + sum(rows_joined(children.apply(i)) for i in range(children.size()))


def test_floor_breaches_do_not_pair_prints_with_configs(spark):
    """300 configs watch one symbol with 400 prints: prints are joined with one floor, and each floor still gets its own sums."""
    start = dt.datetime(2024, 1, 2)
    prints = spark.createDataFrame([(i, "AAA", start + dt.timedelta(seconds=400 - i), 1.0 + i // 2, 1) for i in range(400)],
                                   "trade_id BIGINT, exchange_symbol STRING, ts TIMESTAMP_NTZ, price DOUBLE, size BIGINT")
    floors = spark.createDataFrame([(c, "AAA", c / 2) for c in range(300)],
                                   "config_id BIGINT, exchange_symbol STRING, min_price DOUBLE")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan that runs is then the plan read below
    try:
        breaches = floor_breaches(prints, floors)
        got = {tuple(r) for r in breaches.collect()}
        joined = rows_joined(breaches._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # floor c / 2 is reached by the prices 1, 2, ... up to it, with two prints each
    assert got == {(c, "AAA", start.date(), start + dt.timedelta(seconds=401 - 2 * (c // 2)), 2 * (c // 2), 1.0)
                   for c in range(2, 300)}
    assert 0 < joined <= 2 * 400 + 300
