"""The partitioned bar target: scoped rewrites, crash recovery, failure audit."""

import os

import pytest
from pyspark.sql import functions as F
from marketbars.plans import loads, pipeline
from marketbars.session import local_path
from marketbars.testing import diff_rows


def _files(path):
    out = {}
    for part in sorted(os.listdir(local_path(path))):
        if part.startswith("event_date="):
            out[part] = sorted(f for f in os.listdir(os.path.join(local_path(path), part))
                               if f.endswith(".parquet"))
    return out


def test_response_backfill_audits_every_run(spark, small, scratch):
    root = f"{scratch}/bf"
    pipeline.backfill_from_responses(spark, small, work_root=root)
    runs = (spark.read.parquet(f"{small}/api_responses.parquet").where("timespan = 'day'")
            .select("range_to").distinct().count())
    assert spark.read.parquet(f"{root}/audit").count() == runs


def test_jobs_with_nothing_to_write_return_empty_tables(spark, small):
    from marketbars.plans import alerting
    assert alerting.alert_digest(spark, small, run_date="2030-01-01").count() == 0
    assert alerting.alert_gate(spark, small, run_date="2030-01-01").count() == 0
    assert loads.backfill_target(spark, small, start_date="2030-01-01").count() == 0
    assert loads.upsert_bars(spark, small, run_date="2030-01-01").count() == \
        spark.read.parquet(f"{small}/bar_history.parquet").count()


def test_rerun_of_a_failed_run_keeps_what_later_runs_stored(spark, small, scratch, monkeypatch):
    """The alerts of the 24th fail after its load; the 25th runs; the 24th runs again."""
    from marketbars.operators import alerts
    root, target = f"{scratch}/rerun", f"{scratch}/rerun-target"
    with monkeypatch.context() as broken:
        broken.setattr(alerts, "price_alerts", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.daily_load_and_alert(spark, small, "2024-06-24", target_path=target, work_root=root)
    want = pipeline.daily_load_and_alert(spark, small, "2024-06-25", target_path=target, work_root=root).collect()
    again = pipeline.daily_load_and_alert(spark, small, "2024-06-24", target_path=target)  # another work folder
    assert not diff_rows(again.collect(), want)


def test_a_crashed_first_write_is_no_table(spark, small, scratch):
    target = f"{scratch}/crashed"
    spark.read.parquet(f"{small}/bar_history.parquet").limit(4).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target)
    rows = loads.upsert_bars(spark, small, target_path=target).count()
    assert rows >= spark.read.parquet(f"{small}/bar_history.parquet").count()


def test_json_must_end_with_its_value(spark):
    from marketbars.functions.jsontext import parse_json_text
    from pyspark.sql import functions as F
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = {'{"a": 1}': True, ' [1, 2]\n': True, '{"a": 1} junk }': False, "502 Bad Gateway": False, "1, 2": False,
             '{"a": 1, "a": 2}': True, "": False, '{"a"': False, "null": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_json_text(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_a_second_backfill_adds_just_what_landed_since(spark, odd, scratch):
    landing = f"{scratch}/later"
    spark.read.parquet(f"{odd}/bar_history.parquet").write.parquet(f"{landing}/bar_history.parquet")
    responses = spark.read.parquet(f"{odd}/api_responses.parquet")
    old = "range_to < date'2024-06-10'"
    for landed in (responses.where(old), responses.where(f"not ({old})"), responses.limit(0)):
        landed.coalesce(1).write.mode("append").parquet(f"{landing}/api_responses.parquet")
        got = pipeline.backfill_from_responses(spark, landing, work_root=f"{scratch}/twice")
    want = pipeline.backfill_from_responses(spark, odd)
    assert not diff_rows(got.collect(), want.collect())
