"""Dates never depend on the session zone; approximations stay within bounds."""

import datetime as dt

from marketbars.functions.time import epoch_ms_to_date, epoch_ms_to_timestamp, period_start


def test_epoch_conversions_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.createDataFrame([(1704171600000,), (1704153599999,)], "t BIGINT") \
                .select(epoch_ms_to_date("t").alias("d"), epoch_ms_to_timestamp("t").alias("ts"),
                        period_start(epoch_ms_to_timestamp("t"), "week").alias("w"),
                        period_start(epoch_ms_to_timestamp("t"), "hour").alias("h")).collect()
            assert [r.d for r in row] == [dt.date(2024, 1, 2), dt.date(2024, 1, 1)]
            assert row[0].ts == dt.datetime(2024, 1, 2, 5, 0)
            assert row[0].w == dt.datetime(2024, 1, 1) and row[1].w == dt.datetime(2024, 1, 1)
            assert row[1].h == dt.datetime(2024, 1, 1, 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
