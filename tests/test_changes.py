"""Jobs that follow how bars, alerts and configs changed over time, on rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.operators import alerts as A
from marketbars.plans import alerting, pipeline
from marketbars.sinks.tables import read_table
from marketbars.sources import configs as C

DAY = dt.date(2024, 3, 4)


def _day(n):
    return DAY + dt.timedelta(days=n)


def _at(n, hour=12):
    return dt.datetime(2024, 3, 4, hour) + dt.timedelta(days=n)


def _thresholds(spark, *rows):
    return spark.createDataFrame(
        [(c, i + 1, s, lo, None) for i, (c, s, lo) in enumerate(rows)],
        "config_id bigint, position int, exchange_symbol string, min_price double, max_price double")


def test_revised_closes_take_alerts_back(spark):
    closes = [(0, 9.0), (1, 9.5), (2, 11.0), (3, None), (4, float("nan")), (5, 10.0), (5, 12.0)]
    batches = spark.createDataFrame([(_day(r), "AB", DAY, c) for r, c in closes] + [(DAY, None, DAY, 1.0)],
                                    "run_date date, exchange_symbol string, event_date date, close_price double")
    rows = A.alert_changes(batches, _thresholds(spark, (1, "AB", 10.0), (2, "ab", 10.0), (3, "AB", None))).collect()
    assert sorted((r.run_date, r.config_id, r.change, r.close_price, r.previous_close) for r in rows) == [
        (_day(0), 1, "new", 9.0, None), (_day(2), 1, "withdrawn", 11.0, 9.5), (_day(5), 1, "new", 10.0, 11.0)]


def test_episodes_span_days_without_a_close(spark):
    closes = [(0, 12.0), (1, 9.0), (2, None), (4, 8.0), (5, 10.5), (6, 10.0), (6, 11.0)]
    bars = spark.createDataFrame([("AB", _day(d), c) for d, c in closes] + [("AB", None, 1.0), (None, DAY, 1.0)],
                                 "exchange_symbol string, event_date date, close_price double")
    rows = A.breach_episodes(bars, _thresholds(spark, (1, "AB", 10.0))).collect()
    assert sorted((r.first_date, r.last_date, r.days, r.lowest_close, r.recovered_on) for r in rows) == [
        (_day(1), _day(4), 2, 8.0, _day(5)), (_day(6), _day(6), 1, 10.0, None)]


PRINTS = ("trade_id bigint, exchange_symbol string, ts timestamp_ntz, price double, size bigint, "
          "received_at timestamp_ntz")


def test_a_run_uses_the_latest_version_by_its_midnight(spark):
    midnight = dt.datetime(2024, 3, 6)
    configs = spark.createDataFrame(
        [(1, "a", "{}", _at(-50)), (2, "a", "{}", midnight), (3, "a", "not json", _at(2)),
         (4, "a", "{}", midnight + dt.timedelta(microseconds=1)), (5, "b", "{}", _at(3)), (6, "b", "{}", _at(3))],
        "config_id bigint, config_name string, doc string, updated_at timestamp_ntz")
    rows = C.runs_in_force(C.parse_configs(configs), F.lit(DAY), F.lit(_day(3))).collect()
    # the run of the 5th starts at midnight of the 6th, in time for version 2
    assert sorted((r.run_date, r.config_id) for r in rows) == [
        (_day(0), 1), (_day(1), 2), (_day(2), 4), (_day(3), 4), (_day(3), 6)]


@pytest.mark.parametrize("job", [alerting.alert_corrections, pipeline.alerts_as_configured])
def test_one_message_per_run_and_config(spark, small, scratch, job):
    told = job(spark, small, outbox_path=scratch).groupBy("run_date", "config_id").count()
    expected = sorted(map(tuple, told.collect()))
    job(spark, small, outbox_path=scratch)
    sent = read_table(spark, scratch, ("run_date", "config_id", "alert_count"))
    assert expected and sorted(map(tuple, sent.collect())) == expected
