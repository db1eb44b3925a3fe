"""Scheduled runs over recorded responses: one daily run, or a catch-up.

A daily run takes the run date's recorded day responses, keeps each
ticker's latest usable answer, normalises it into canonical bars (staging),
upserts staging into the bar target, alerts on the staging batch against each
config's current thresholds, writes one digest per config with alerts and one
audit row for the run.  An audit ledger makes a replayed run a no-op for the
target, and outbox and audit rows are keyed by run so replays replace them.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import alerts as A
from marketbars.operators import merge as M
from marketbars.plans.defaults import LOOKBACK_DAYS, RUN_DATE
from marketbars.plans.alerting import outbox_recipients
from marketbars.plans.ingest import request_plan
from marketbars.plans.loads import (AUDIT_COLUMNS, AUDIT_SCHEMA, read_hourly, target_from_history, upsert_hourly,
                                    write_audit)
from marketbars.plans.runlog import finish_loads, load_runs
from marketbars.schema import BAR_COLUMNS, HOURLY_TARGET_COLUMNS, INTRADAY_COLUMNS
from marketbars.session import scratch_path
from marketbars.sinks import warehouse as W
from marketbars.sinks.tables import (overwrite_partitions, overwrite_table, path_exists, replace_partition,
                                     table_exists)
from marketbars.sinks.tables import read_table as read_written
from marketbars.sources import configs as C
from marketbars.sources import responses as R
from marketbars.sources.tables import read_table


def day_run_staging(responses: DataFrame, load_time=None, timespan: str = "day") -> DataFrame:
    """Bars of each ticker's latest usable response per run, daily or of a finer ``timespan``.

    The run is the response's ``range_to``; ``load_time`` stamps the bars
    (default: the day after the run, at midnight).  Bodies are parsed once;
    the latest response per (ticker, run) is picked by a partially
    aggregating ``max`` over the parsed rows, then exploded.
    """
    asked = responses.where(F.col("timespan") == timespan)
    latest = R.latest_usable_responses(asked, key=("ticker", "range_to"))
    stamp = (F.lit(load_time).cast("timestamp_ntz") if load_time is not None
             else F.date_add("range_to", 1).cast("timestamp_ntz"))
    finer = timespan != "day"
    bars = R.explode_bars(latest.withColumn("aud_ins_dttm", stamp), intraday=finer, carry=("range_to",))
    return bars.withColumnRenamed("range_to", "run_date").select(
        *(INTRADAY_COLUMNS if finer else BAR_COLUMNS), "run_date")


def failure_status(exc: BaseException) -> str:
    """Audit outcome of a failed run: a load error raised by Spark (reading or
    writing tables) or any other, unexpected error."""
    if isinstance(exc, (PySparkException, Py4JJavaError)):
        return "load_error"
    return "unexpected_error"


def _applied_runs(spark: SparkSession, audit_path: str) -> set:
    if not path_exists(spark, audit_path):
        return set()
    rows = (read_written(spark, audit_path, schema=AUDIT_SCHEMA)
            .where(F.col("status") == "success")
            .select("run_date").distinct().collect())
    return {r[0] for r in rows}


def _write_outcome(spark: SparkSession, folder: str, outbox: str, run_date: str, status: str,
                   reason: str | None = None) -> None:
    """Put the run's status message for each config into its part of the outbox."""
    run = spark.createDataFrame([(dt.date.fromisoformat(run_date), status, reason)],
                                "run_date date, status string, reason string")
    messages = A.outcome_messages(run, outbox_recipients(spark, folder))
    replace_partition(messages.drop("run_date"), outbox, "kind", "status")


def daily_load_and_alert(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                         load_time: str | None = None, target_path: str | None = None,
                         work_root: str | None = None) -> DataFrame:
    """One scheduled run for ``run_date``; returns the target after the run."""
    root = work_root or scratch_path(spark, "daily-run")
    target = target_from_history(spark, folder, target_path or f"{root}/target")
    # the ledger belongs to the target: a replay in another work folder finds it
    audit_path = f"{target.rstrip('/')}-audit"
    loaded = False
    load_time = load_time or (dt.date.fromisoformat(run_date) + dt.timedelta(days=1)).isoformat()
    run = F.lit(run_date).cast("date")
    responses = (read_table(spark, folder, "api_responses")
                 .where((F.col("timespan") == "day") & (F.col("range_to") == run)))
    staging = day_run_staging(responses, load_time).persist()
    try:
        overwrite_table(staging.drop("run_date"), f"{root}/staging")
        rejected_responses = R.classify(responses).join(
            R.with_parsed_body(responses).where(R.usable()).select("response_id"),
            "response_id", "left_anti")
        replace_partition(rejected_responses, f"{root}/rejected-responses", "run_date", run_date)
        finish_loads(spark, target)
        if dt.date.fromisoformat(run_date) not in _applied_runs(spark, audit_path):
            load_runs(spark, staging, target, audit_path, f"{root}/rejected-bars", (run_date,))
        loaded = True
        configs = C.parse_configs(read_table(spark, folder, "watch_configs"))
        current = C.latest_parsed(configs)
        alerts = A.alert_order(A.price_alerts(staging, C.threshold_entries(current).drop("entry"),
                                              keep=("position", "run_date")),
                               group=("run_date", "config_id"))
        digest = A.alert_digest(alerts, C.recipients_line(current))
        outbox = f"{root}/outbox/run_date={run_date}"
        replace_partition(digest.drop("run_date"), outbox, "kind", "alert")
        _write_outcome(spark, folder, outbox, run_date, "success")
    except Exception as exc:
        failed = spark.createDataFrame(
            [(dt.date.fromisoformat(run_date), failure_status(exc), 0, 0, 0, 0, 0)],
            "run_date date, status string, batch_rows bigint, inserted bigint, "
            "updated bigint, kept bigint, rejected bigint")
        # a load that went through stays recorded as such when the alerts fail after it
        overwrite_partitions(failed.select(*AUDIT_COLUMNS),
                             f"{root}/failed-alerts" if loaded else audit_path, ("run_date",))
        status = "load_error" if failure_status(exc) == "load_error" else "failed"
        _write_outcome(spark, folder, f"{root}/outbox/run_date={run_date}", run_date, status, str(exc))
        raise
    finally:
        staging.unpersist()
    return W.read_target(spark, target)


def backfill_from_responses(spark: SparkSession, folder: str, target_path: str | None = None,
                            work_root: str | None = None) -> DataFrame:
    """Replay every recorded daily run from the responses onto the target,
    oldest run first, in one pass; one audit row per run.

    A later call replays all runs again, with responses that have landed since.  It
    changes nothing where there are none."""
    root = work_root or scratch_path(spark, "response-backfill")
    target = target_from_history(spark, folder, target_path or f"{root}/target")
    responses = read_table(spark, folder, "api_responses")
    finish_loads(spark, target)
    staging = M.without_stored_appends(W.read_target(spark, target), day_run_staging(responses))
    # every recorded run gets an audit row, also runs without a usable response
    runs = [str(r[0]) for r in responses.where(F.col("timespan") == "day")
            .select("range_to").distinct().collect()]
    load_runs(spark, staging, target, f"{root}/audit", f"{root}/rejected-bars", tuple(runs))
    return W.read_target(spark, target)


def alerts_as_configured(spark: SparkSession, folder: str, outbox_path: str | None = None) -> DataFrame:
    """Alerts of every recorded daily run under the configs in force at that run, not under today's.

    One digest per run and config with alerts, to the recipients of that version, goes to an
    outbox of its own, which each replay writes anew."""
    responses = read_table(spark, folder, "api_responses")
    first, last = responses.where(F.col("timespan") == "day").agg(F.min("range_to"), F.max("range_to")).first()
    parsed = C.parse_configs(read_table(spark, folder, "watch_configs"))
    thresholds = C.threshold_entries(parsed).drop("entry").join(
        C.runs_in_force(parsed, F.lit(first).cast("date"), F.lit(last).cast("date")), "config_id")
    alerts = A.price_alerts(day_run_staging(responses), thresholds, keep=("position", "run_date"),
                            on=("exchange_symbol", "run_date"))
    digest = A.alert_digest(A.alert_order(alerts, group=("run_date", "config_id")), C.recipients_line(parsed))
    overwrite_table(digest, outbox_path or scratch_path(spark, "replay-outbox"), ("run_date",))
    return alerts.select("run_date", "config_id", "event_date", "exchange_symbol", "close_price", "status")


def hourly_target_load(spark: SparkSession, folder: str, target_path: str | None = None,
                       work_root: str | None = None) -> DataFrame:
    """Load every recorded hourly run into the stored hourly target, oldest first.

    The target starts as the stored hourly history; a later call with the same
    ``target_path`` merges into it.  Rejected bars and one audit row per run go to
    tables under ``work_root``."""
    root = work_root or scratch_path(spark, "hourly-load")
    target = target_path or f"{root}/target"
    if not table_exists(spark, target):
        stored = read_table(spark, folder, "intraday_history").withColumn("event_date", F.col("event_datetime").cast("date"))
        W.seed_target(stored, target, columns=HOURLY_TARGET_COLUMNS)
    responses = read_table(spark, folder, "api_responses").where(F.col("timespan") == "hour")
    result = upsert_hourly(spark, day_run_staging(responses, timespan="hour"), target, scratch_path(spark, "hourly-merge"))
    overwrite_table(result.rejected, f"{root}/rejected-bars")
    runs = [str(r[0]) for r in responses.select("range_to").distinct().collect()]
    write_audit(spark, result.counts, f"{root}/audit", runs=tuple(runs))
    return read_hourly(spark, target)


def fetch_load_alert_runs(spark: SparkSession, folder: str, target_path: str | None = None,
                          work_root: str | None = None) -> DataFrame:
    """Plan, fetch, load and alert for every recorded run date; report each request.

    Recorded responses answer the planned requests.  The answers land once, unparsed;
    their bars are upserted run by run, and alerts, digests, failed requests and audit
    rows are written under ``work_root``.  Runs in the target's ledger are not loaded again."""
    root = work_root or scratch_path(spark, "fetch-runs")
    target = target_from_history(spark, folder, target_path or f"{root}/target")
    ledger = f"{target.rstrip('/')}-audit"
    recorded = read_table(spark, folder, "api_responses").where((F.col("timespan") == "day") & (F.col("multiplier") == 1))
    days = read_table(spark, folder, "api_responses").where(F.col("timespan") == "day").select(
        F.col("range_to").alias("run_date")).distinct()
    # each run asks for each watched symbol: the product is the plan
    requests = days.crossJoin(request_plan(spark, folder).select("ticker"))
    asked = requests.select("ticker", F.col("run_date").alias("range_to"),
                            F.date_sub("run_date", LOOKBACK_DAYS).alias("range_from"))
    fetched = R.final_answers(recorded.join(asked, ["ticker", "range_from", "range_to"], "left_semi"))
    overwrite_table(fetched, f"{root}/answers")
    answers = spark.read.parquet(f"{root}/answers")

    outcomes = R.classify(answers).join(answers.select("response_id", "attempts"), "response_id").select(
        "ticker", F.col("range_to").alias("run_date"), "attempts", "outcome", "bar_count")
    report = requests.join(outcomes, ["run_date", "ticker"], "left").select(
        "run_date", "ticker", F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("outcome", F.lit(R.REQUEST_ERROR)).alias("outcome"),
        F.coalesce("bar_count", F.lit(0)).alias("bar_count"))
    overwrite_table(report.where(~F.col("outcome").isin(R.OK, R.EMPTY)), f"{root}/failed-requests")

    finish_loads(spark, target)
    overwrite_table(day_run_staging(answers), f"{root}/staging")
    staging = spark.read.parquet(f"{root}/staging")
    done = read_written(spark, ledger, schema=AUDIT_SCHEMA).where(F.col("status") == "success").select("run_date")
    fresh = staging.join(done, "run_date", "left_anti")
    # counted before the commit changes the target
    changes = M.symbol_counts(fresh, M.plan_runs(W.touched_rows(W.read_target(spark, target), fresh), fresh))
    counted = changes.schema
    overwrite_partitions(changes, f"{root}/changes", ("run_date",))  # an interrupted call's counts stay
    waiting = days.join(done, "run_date", "left_anti").collect()
    load_runs(spark, fresh, target, ledger, f"{root}/rejected-bars", tuple(str(r[0]) for r in waiting))

    current = C.latest_parsed(C.parse_configs(read_table(spark, folder, "watch_configs")))
    alerts = A.price_alerts(staging, C.threshold_entries(current).drop("entry"), keep=("position", "run_date"))
    digest = A.alert_digest(A.alert_order(alerts, group=("run_date", "config_id")), C.recipients_line(current))
    overwrite_partitions(digest, f"{root}/outbox", ("run_date", "kind"))
    raised = alerts.groupBy("run_date", "exchange_symbol").agg(F.count(F.lit(1)).alias("alerts"))
    counts = read_written(spark, f"{root}/changes", schema=counted).join(raised, ["run_date", "exchange_symbol"], "full")
    return (report.join(counts.withColumnRenamed("exchange_symbol", "ticker"), ["run_date", "ticker"], "left")
            .select(*report.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ("inserted", "updated", "alerts")]))
