"""Streaming jobs resume after a stop without skipping or repeating input."""

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from marketbars.operators import merge
from marketbars.plans import loads
from marketbars.session import local_path
from marketbars.sinks.tables import overwrite_partitions
from marketbars.streaming import loads as stream_loads
from marketbars.streaming import responses as stream_responses
from marketbars.testing import diff_rows


def _land(spark, src, folder, name, predicate, path):
    spark.read.parquet(f"{src}/{name}.parquet").where(predicate).coalesce(1) \
        .write.mode("append").parquet(path)


def test_incremental_upsert_resumes(spark, small, scratch):
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{small}/bar_history.parquet").write.parquet(
        f"{landing}/bar_history.parquet")
    batches = f"{landing}/bar_batches.parquet"
    cut = F.col("run_date") <= dt.date(2024, 6, 12)
    _land(spark, small, landing, "bar_batches", cut, batches)
    root = f"{scratch}/stream"
    stream_loads.incremental_upsert(spark, landing, root=root, max_files_per_trigger=1)
    _land(spark, small, landing, "bar_batches", ~cut, batches)
    out = stream_loads.incremental_upsert(spark, landing, root=root, max_files_per_trigger=1)
    want = loads.target_as_of_run(spark, small, "2099-01-01")
    msg = diff_rows(out.collect(), want.collect())
    assert not msg, msg
    again = stream_loads.incremental_upsert(spark, landing, root=root)
    assert not diff_rows(again.collect(), want.collect())
    audit = spark.read.parquet(f"{root}/audit")
    assert audit.count() == audit.select("run_date").distinct().count() == \
        spark.read.parquet(f"{small}/bar_batches.parquet").select("run_date").distinct().count()


def test_response_stream_keeps_each_response_once(spark, small, scratch):
    root = f"{scratch}/resp"
    out = stream_responses.streaming_response_ingest(spark, small, root=root)
    assert out.count() == out.select("response_id", "result_index").distinct().count()
    assert stream_responses.streaming_response_ingest(spark, small, root=root).count() == \
        out.count()


def test_late_and_split_runs_equal_all_runs_in_order(spark, small, scratch):
    """An older run lands after newer ones, in two files; one file lands twice."""
    landing = f"{scratch}/late-landing"
    spark.read.parquet(f"{small}/bar_history.parquet").write.parquet(
        f"{landing}/bar_history.parquet")
    batches = f"{landing}/bar_batches.parquet"
    older = F.col("run_date") == dt.date(2024, 6, 10)
    half = F.coalesce(F.crc32("exchange_symbol") % 2 == 0, F.lit(True))
    root = f"{scratch}/late"
    for landed in (~older, older & half, older & ~half, older & ~half):
        _land(spark, small, landing, "bar_batches", landed, batches)
        got = stream_loads.incremental_upsert(spark, landing, root=root)
    want = loads.target_as_of_run(spark, small, run_date="2024-12-31")
    assert diff_rows(got.collect(), want.collect()) == ""
    runs = spark.read.parquet(f"{small}/bar_batches.parquet").select("run_date").distinct().count()
    audit = spark.read.parquet(f"{root}/audit")
    assert audit.count() == runs and audit.select("status").distinct().collect() == [("success",)]


def test_a_run_reads_no_landed_rows_of_other_dates(spark, small, scratch):
    """The stored rows of a date that later runs leave alone are made unreadable."""
    landing, root = f"{scratch}/dates-landing", f"{scratch}/dates"
    spark.read.parquet(f"{small}/bar_history.parquet").write.parquet(f"{landing}/bar_history.parquet")
    path, run = f"{landing}/bar_batches.parquet", F.col("run_date")
    runs = spark.read.parquet(f"{small}/bar_batches.parquet")
    first, last = runs.agg(F.min("run_date"), F.max("run_date")).first()
    oldest = runs.where(run == first).agg(F.min("event_date")).first()[0]
    assert runs.where((run == last) & (F.col("event_date") == oldest)).isEmpty()
    _land(spark, small, landing, "bar_batches", run == first, path)
    stream_loads.incremental_upsert(spark, landing, root=root)
    files = list(pathlib.Path(local_path(root)).glob(f"landed/event_date={oldest}/*/part-*.parquet"))
    for file in files:
        file.write_bytes(b"no longer a table")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    _land(spark, small, landing, "bar_batches", run == last, path)
    got = stream_loads.incremental_upsert(spark, landing, root=root)
    history = spark.read.parquet(f"{small}/bar_history.parquet")
    want = merge.apply_runs(history, runs.where(run.isin(first, last)))
    assert files and not diff_rows(got.collect(), want.select(*got.columns).collect())


PRINTS = ("trade_id BIGINT, exchange_symbol STRING, ts TIMESTAMP_NTZ, price DOUBLE, size BIGINT, venue STRING, "
          "conditions ARRAY<STRING>, received_at TIMESTAMP_NTZ")


def _trade(trade_id, day, price, received, symbol="AAA", size=10):
    """A made-up execution on a day of January, received on another."""
    return trade_id, symbol, dt.datetime(2024, 1, day, 15), price, size, None, None, dt.datetime(2024, 1, received, 16)


def _land_rows(spark, rows, folder):
    spark.createDataFrame(rows, PRINTS).coalesce(1).write.mode("append").parquet(f"{folder}/trade_prints.parquet")


def test_a_date_whose_only_trade_moves_or_is_voided_has_no_bar(spark, scratch):
    for landed, dates in (([_trade(1, 2, 9.0, 2), _trade(2, 3, 9.0, 3), _trade(3, 4, 9.0, 4)], [2, 3, 4]),
                          ([_trade(1, 5, 9.0, 6), _trade(3, 4, None, 6)], [3, 5]),
                          ([_trade(3, 4, 8.0, 7)], [3, 4, 5])):
        _land_rows(spark, landed, scratch)
        got = stream_loads.streaming_trade_bars(spark, scratch, root=f"{scratch}/emptied")
        assert sorted(r.event_date.day for r in got.collect()) == dates


def test_a_correction_computes_only_its_minute_again(spark, scratch):
    """A stored minute is altered by hand: what a correction elsewhere in its hour leaves alone keeps the mark."""
    root = f"{scratch}/levels"

    def later(trade):
        return *trade[:2], trade[2].replace(minute=10), *trade[3:]

    _land_rows(spark, [_trade(1, 2, 9.0, 2), later(_trade(2, 2, 8.0, 2)), later(_trade(3, 2, 7.0, 2))], scratch)
    stream_loads.streaming_bars_by_timespan(spark, scratch, root=root)
    minutes = spark.read.schema(stream_loads.PERIOD_SCHEMA).parquet(f"{root}/minute").collect()
    marked = [r.asDict() | {"highest_price": 99.0} if r.period_start.minute == 0 else r.asDict() for r in minutes]
    overwrite_partitions(spark.createDataFrame(marked, stream_loads.PERIOD_SCHEMA),
                         f"{root}/minute", ("event_date",))
    _land_rows(spark, [later(_trade(2, 2, 6.0, 3))], scratch)
    got = stream_loads.streaming_bars_by_timespan(spark, scratch, root=root).collect()
    assert sorted((r.timespan, r.period_start.minute, r.highest_price, r.lowest_price, r.close_price) for r in got) == [
        ("day", 0, 99.0, 6.0, 7.0), ("hour", 0, 99.0, 6.0, 7.0), ("minute", 0, 99.0, 9.0, 9.0), ("minute", 10, 7.0, 6.0, 7.0)]
    _land_rows(spark, [_trade(i, 2, None, 4) for i in (1, 2, 3)], scratch)
    assert stream_loads.streaming_bars_by_timespan(spark, scratch, root=root).isEmpty()


def test_trades_stay_current_without_streaming_state(spark, scratch):
    """A trade moves twice and its first print lands again: what counts is the newest print, found among the stored ones."""
    root = f"{scratch}/stateless"
    for landed, bars in (([_trade(1, 2, 9.0, 2), _trade(2, 2, 8.0, 2)], [(2, 2)]),
                         ([_trade(1, 3, 9.0, 3)], [(2, 1), (3, 1)]),
                         ([_trade(1, 4, 9.0, 4), _trade(3, 3, 7.0, 3)], [(2, 1), (3, 1), (4, 1)]),
                         ([_trade(1, 2, 9.0, 2)], [(2, 1), (3, 1), (4, 1)])):
        _land_rows(spark, landed, scratch)
        got = stream_loads.streaming_trade_bars(spark, scratch, root=root).collect()
        assert sorted((r.event_date.day, r.number_of_transactions) for r in got) == bars
    assert not pathlib.Path(local_path(root), "checkpoint", "state").exists()
