"""Loads of recorded runs: targets that later calls merge into, and what runs leave beside them."""

import pytest
from pyspark.sql import functions as F

from marketbars.operators.alerts import OUTCOME_TEXTS
from marketbars.plans import alerting, loads, pipeline
from marketbars.testing import diff_rows


def test_hourly_batches_merge_into_the_stored_target(spark, small, scratch):
    once = loads.upsert_intraday_bars(spark, small, target_path=f"{scratch}/hourly").collect()
    twice = loads.upsert_intraday_bars(spark, small, target_path=f"{scratch}/hourly").collect()
    assert once and diff_rows(once, twice) == ""


def test_hourly_load_in_two_calls_equals_one(spark, small, scratch):
    responses = spark.read.parquet(f"{small}/api_responses.parquet").where("timespan = 'hour'")
    middle = responses.select(F.percentile_approx(F.unix_date("range_to"), 0.5)).first()[0]
    early = F.unix_date("range_to") <= middle
    for name, part in (("early", responses.where(early)), ("late", responses.where(~early))):
        part.write.parquet(f"{scratch}/{name}/api_responses.parquet")
        spark.read.parquet(f"{small}/intraday_history.parquet").write.parquet(f"{scratch}/{name}/intraday_history.parquet")
        got = pipeline.hourly_target_load(spark, f"{scratch}/{name}", target_path=f"{scratch}/target")
    assert diff_rows(got.collect(), pipeline.hourly_target_load(spark, small).collect()) == ""


def test_repeated_runs_leave_the_target_unchanged(spark, odd, scratch):
    paths = {"target_path": f"{scratch}/bars", "work_root": f"{scratch}/work"}
    first = pipeline.fetch_load_alert_runs(spark, odd, **paths).collect()
    stored = loads.warehouse_scan(spark, odd, target_path=f"{scratch}/bars").collect()
    again = pipeline.fetch_load_alert_runs(spark, odd, **{**paths, "work_root": f"{scratch}/again"})
    assert diff_rows(stored, loads.warehouse_scan(spark, odd, target_path=f"{scratch}/bars").collect()) == ""
    assert again.agg(F.sum("inserted"), F.sum("updated")).first() == (0, 0)
    outbox = spark.read.parquet(f"{scratch}/work/outbox")
    assert sum(r.alerts for r in first) == outbox.agg(F.sum("alert_count")).first()[0]


def test_digests_and_status_messages_share_an_outbox(spark, small, scratch):
    outbox = f"{scratch}/outbox"
    status = alerting.run_outcome_messages(spark, small, outbox_path=outbox).collect()
    digests = alerting.alert_digest(spark, small, outbox_path=outbox).collect()
    assert len(status) + len(digests) == spark.read.parquet(outbox).count()
    assert len(alerting.run_outcome_messages(spark, small, outbox_path=outbox).collect()) == len(status)


@pytest.mark.parametrize("fails", [False, True])
def test_a_daily_run_reports_its_outcome(spark, small, scratch, monkeypatch, fails):
    if fails:
        def broken(*args, **kwargs):
            raise ValueError("made up for this test")
        monkeypatch.setattr(pipeline.W, "upsert_into_table", broken)
        with pytest.raises(ValueError):
            pipeline.daily_load_and_alert(spark, small, work_root=scratch)
    else:
        pipeline.daily_load_and_alert(spark, small, work_root=scratch)
    sent = spark.read.parquet(f"{scratch}/outbox").where("kind = 'status'").select("config_id", "subject").collect()
    assert {r.subject for r in sent} == {OUTCOME_TEXTS["failed" if fails else "success"][0]}
    assert len(sent) == alerting.outbox_recipients(spark, small).count()
