"""Alert jobs: thresholds per config, alerts per run and across runs, digests.

Configs are the current version of each config name (see
``sources.configs.latest_versions``).  A batch is the landed bars of one run
(``bar_batches`` rows with that ``run_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import alerts as A
from marketbars.operators import merge as M
from marketbars.plans.defaults import RUN_DATE
from marketbars.plans.loads import history
from marketbars.session import scratch_path
from marketbars.sinks.tables import overwrite_partitions, overwrite_table, replace_partition
from marketbars.sinks.tables import read_table as read_written
from marketbars.sources import configs as C
from marketbars.sources import responses as R
from marketbars.sources.tables import read_table


def _batch(spark: SparkSession, folder: str, run_date: str | None) -> DataFrame:
    bars = read_table(spark, folder, "bar_batches")
    if run_date is None:
        return bars
    return bars.where(F.col("run_date") == F.lit(run_date).cast("date"))


def _thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return C.current_thresholds(read_table(spark, folder, "watch_configs"))


def threshold_join(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Each batch bar of the run paired with every config's bounds for its symbol."""
    paired = A.threshold_join(_batch(spark, folder, run_date), _thresholds(spark, folder))
    return paired.select("config_id", "position", "event_date", "exchange_symbol",
                         "close_price", "min_price", "max_price")


def price_alerts(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Closes of the run's batch at or below each config's floor, labelled."""
    return A.price_alerts(_batch(spark, folder, run_date), _thresholds(spark, folder))


def price_alerts_both_sides(spark: SparkSession, folder: str,
                            run_date: str = RUN_DATE) -> DataFrame:
    """Closes at or below the floor or at or above the ceiling, labelled."""
    return A.price_alerts(_batch(spark, folder, run_date), _thresholds(spark, folder),
                          sides="both")


def _ordered_alerts(spark, folder, run_date):
    alerts = A.price_alerts(_batch(spark, folder, run_date), _thresholds(spark, folder),
                            keep=("position",))
    return A.alert_order(alerts)


def alert_order(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Alerts numbered per config as the digest lists them."""
    return _ordered_alerts(spark, folder, run_date).select(
        "config_id", "event_date", "exchange_symbol", "close_price", "status",
        "position", "alert_rank")


def alert_gate(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Configs whose run has at least one alert, with the alert count."""
    alerts = price_alerts(spark, folder, run_date)
    return A.alert_gate(alerts, run_date).select("run_date", "config_id", "alert_count")


def alert_digest(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                 outbox_path: str | None = None) -> DataFrame:
    """One outbox message per config with alerts; written to the outbox table
    partitioned by run date, so a replayed run replaces its own messages."""
    ordered = _ordered_alerts(spark, folder, run_date).withColumn(
        "run_date", F.lit(run_date).cast("date"))
    parsed = C.parse_configs(read_table(spark, folder, "watch_configs"))
    recipients = C.recipients_line(C.latest_parsed(parsed))
    digest = A.alert_digest(ordered, recipients)
    columns = ("run_date", "config_id", "kind", "recipients", "subject", "alert_count", "body")
    outbox = outbox_path or scratch_path(spark, "outbox")
    rows = digest.select(*columns)
    # a rerun without alerts takes its old messages back
    replace_partition(rows.drop("run_date"), f"{outbox}/run_date={run_date}", "kind", "alert")
    return (read_written(spark, outbox, columns, schema=rows.schema)
            .where((F.col("run_date") == F.lit(run_date).cast("date")) & (F.col("kind") == "alert")))


def outbox_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Each current config's recipients as one address line."""
    parsed = C.parse_configs(read_table(spark, folder, "watch_configs"))
    return C.recipients_line(C.latest_parsed(parsed))


def alerts_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The floor alert evaluated for every landed run, tagged with the run."""
    return A.price_alerts(_batch(spark, folder, None), _thresholds(spark, folder),
                          keep=("run_date",))


def first_breach_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per breach across overlapping runs, with the run that first
    reported it, how many runs did, and the latest run's label."""
    alerts = alerts_all_runs(spark, folder)
    latest = F.max(F.struct(F.col("run_date"), (F.col("status") == A.STATUS_ABOVE)
                            .alias("above")))
    return (alerts.groupBy("config_id", "exchange_symbol", "event_date")
            .agg(F.min("run_date").alias("first_run_date"),
                 F.count_distinct("run_date").alias("runs"),
                 latest.alias("latest"))
            .select("config_id", "exchange_symbol", "event_date", "first_run_date", "runs",
                    F.when(F.col("latest.above"), F.lit(A.STATUS_ABOVE))
                    .otherwise(F.lit(A.STATUS_BELOW)).alias("last_status")))


def breach_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per config and symbol: distinct breach dates over all runs and the lowest close."""
    return (alerts_all_runs(spark, folder)
            .groupBy("config_id", "exchange_symbol")
            .agg(F.count_distinct("event_date").alias("breach_days"),
                 F.min("event_date").alias("first_breach"),
                 F.max("event_date").alias("last_breach"),
                 F.min("close_price").alias("min_close")))


def watchlist_coverage(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Per current config and watched symbol: the run's bar count and latest date."""
    parsed = C.parse_configs(read_table(spark, folder, "watch_configs"))
    watched = (C.watchlist_entries(C.latest_parsed(parsed))
               .where(F.col("exchange_symbol").isNotNull())
               .select("config_id", "exchange_symbol").distinct())
    per_symbol = (_batch(spark, folder, run_date).groupBy("exchange_symbol")
                  .agg(F.count(F.lit(1)).alias("bars"),
                       F.max("event_date").alias("latest_event_date")))
    return (watched.join(per_symbol, "exchange_symbol", "left")
            .select("config_id", "exchange_symbol",
                    F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
                    "latest_event_date"))


def alert_digest_all_runs(spark: SparkSession, folder: str,
                          outbox_path: str | None = None) -> DataFrame:
    """The digest outbox for every landed run at once: one message per run and
    config with alerts, written partitioned by run date."""
    alerts = A.price_alerts(_batch(spark, folder, None), _thresholds(spark, folder),
                            keep=("position", "run_date"))
    ordered = A.alert_order(alerts, group=("run_date", "config_id"))
    parsed = C.parse_configs(read_table(spark, folder, "watch_configs"))
    digest = A.alert_digest(ordered, C.recipients_line(C.latest_parsed(parsed)))
    columns = ("run_date", "config_id", "kind", "recipients", "subject", "alert_count", "body")
    outbox = outbox_path or scratch_path(spark, "outbox")
    rows = digest.select(*columns)
    overwrite_partitions(rows, outbox, ("run_date", "kind"))
    return read_written(spark, outbox, columns, schema=rows.schema).where(F.col("kind") == "alert")


def run_outcome_messages(spark: SparkSession, folder: str, outbox_path: str | None = None) -> DataFrame:
    """Tell every config's recipients how each recorded daily run ended.

    Messages join the digests in the outbox, in a partition of their own per run, so a
    repeated run replaces them."""
    day = read_table(spark, folder, "api_responses").where(F.col("timespan") == "day")
    runs = R.run_summary(R.classify(day)).select(
        F.col("range_to").alias("run_date"), "status",
        F.when(F.col("status") == "failed", F.format_string(
            "none of %d requests was answered", "requests")).alias("reason"))
    outbox = outbox_path or scratch_path(spark, "outbox")
    overwrite_partitions(A.outcome_messages(runs, outbox_recipients(spark, folder)), outbox, ("run_date", "kind"))
    ended_well = F.col("subject") == A.OUTCOME_TEXTS["success"][0]
    return (read_written(spark, outbox, schema=A.OUTBOX_SCHEMA).where(F.col("kind") == "status")
            .select("run_date", "config_id", "kind", F.when(ended_well, "success").otherwise("failed").alias("status"),
                    "recipients", "subject", "body"))


def alert_corrections(spark: SparkSession, folder: str, outbox_path: str | None = None) -> DataFrame:
    """Run by run, only what changed: breaches not reported yet, and alerts that a revised close takes back.

    One message per run and config with changes goes to an outbox of its own, which each call
    writes anew for all landed runs, so none is sent twice and none outlives its reason."""
    changes = A.alert_changes(_batch(spark, folder, None), _thresholds(spark, folder))
    ordered = A.alert_order(changes.withColumn("status", F.col("change")), group=("run_date", "config_id"))
    digest = A.alert_digest(ordered, outbox_recipients(spark, folder), kind="correction", subject=A.CHANGES_SUBJECT)
    overwrite_table(digest, outbox_path or scratch_path(spark, "correction-outbox"), ("run_date",))
    return changes.drop("position")


def breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Spells at or below the floor in the bar target, once all landed runs are in it."""
    target = M.apply_runs(history(spark, folder), _batch(spark, folder, None))
    return A.breach_episodes(target, _thresholds(spark, folder)).select(
        "config_id", "exchange_symbol", "first_date", "last_date", "days", "lowest_close", "recovered_on")
