"""Load jobs: staging, upserts into the bar target, backfills and audits.

The bar target is a Parquet table partitioned by ``event_date``.  Jobs that
write take an optional ``target_path``; without one they start a fresh target
from the stored history snapshot (``bar_history``) in a new folder under the
checkpoint root, so every call is independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import merge as M
from marketbars.plans.defaults import BACKFILL_START, LOOKBACK_DAYS, RUN_DATE
from marketbars.schema import (BAR_COLUMNS, BAR_SCHEMA, HOURLY_TARGET_COLUMNS, HOURLY_TARGET_SCHEMA,
                               INTRADAY_COLUMNS, KEY_INTRADAY)
from marketbars.session import scratch_path
from marketbars.sinks import warehouse as W
from marketbars.sinks.tables import overwrite_partitions, overwrite_table, table_exists
from marketbars.sinks.tables import read_table as read_written
from marketbars.sources.tables import read_table

AUDIT_COLUMNS = ("run_date", "status", "batch_rows", "inserted", "updated", "kept", "rejected")
AUDIT_SCHEMA = ("run_date DATE, status STRING, batch_rows BIGINT, inserted BIGINT, "
                "updated BIGINT, kept BIGINT, rejected BIGINT")


def run_batch(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    """The landed bars of one run, as staging (without ``run_date``)."""
    return (read_table(spark, folder, "bar_batches")
            .where(F.col("run_date") == F.lit(run_date).cast("date"))
            .select(*BAR_COLUMNS))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_history").select(*BAR_COLUMNS)


def target_from_history(spark: SparkSession, folder: str, target_path: str | None) -> str:
    """The target at ``target_path`` if one exists there; otherwise a target
    restored from the stored history snapshot (at ``target_path`` or in a new
    folder under the checkpoint root).  Returns its path."""
    if target_path and table_exists(spark, target_path):
        return target_path
    path = target_path or scratch_path(spark, "bar-target")
    W.seed_target(history(spark, folder), path)
    return path


def staging_overwrite(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                      staging_path: str | None = None) -> DataFrame:
    """Replace the staging table with one run's batch and read it back."""
    path = staging_path or scratch_path(spark, "staging")
    overwrite_table(run_batch(spark, folder, run_date), path)
    return spark.read.schema(BAR_SCHEMA).parquet(path).select(*BAR_COLUMNS)


def target_create(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Create the typed target at ``location`` if absent; an existing table is
    left untouched.  Without a location the target restored from the history
    snapshot is used, so its rows come back unchanged."""
    path = location or target_from_history(spark, folder, None)
    W.create_target_if_absent(spark, path)
    return W.read_target(spark, path)


def warehouse_scan(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                   lookback_days: int = LOOKBACK_DAYS,
                   target_path: str | None = None) -> DataFrame:
    """Target rows a run's merge can touch, read from those partitions only.

    Without a target the stored history snapshot is scanned, with the same filter."""
    target = W.read_target(spark, target_path) if target_path else history(spark, folder)
    return W.scan_window(target, run_date, lookback_days)


def update_matched(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Target rows one run's staging updates, with new measures and old stamps."""
    return M.update_matched(history(spark, folder), run_batch(spark, folder, run_date))


def insert_missing(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Staged bars whose key the target lacks."""
    return M.insert_missing(history(spark, folder), run_batch(spark, folder, run_date))


def merge_preview(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Per event date: what merging one run would update, insert, keep, reject."""
    return M.merge_preview(history(spark, folder), run_batch(spark, folder, run_date))


def upsert_bars(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                target_path: str | None = None) -> DataFrame:
    """Merge one run's batch into the target, rewriting only touched dates."""
    path = target_from_history(spark, folder, target_path)
    staging = run_batch(spark, folder, run_date).withColumn(
        "run_date", F.lit(run_date).cast("date"))
    W.upsert_into_table(spark, staging, path, scratch_path(spark, "upsert-work"))
    return W.read_target(spark, path)


def write_audit(spark: SparkSession, counts: DataFrame, audit_path: str,
                status: str = "success", runs: tuple[str, ...] = ()) -> DataFrame:
    """Record one audit row per run; a replayed run replaces its own row.

    ``runs`` lists runs that must get a row even when their batch was empty.
    """
    rows = counts.withColumn("status", F.lit(status)).select(*AUDIT_COLUMNS)
    if runs:
        zero = spark.createDataFrame([(r,) for r in runs], "run_date string").select(
            F.col("run_date").cast("date").alias("run_date"), F.lit(status).alias("status"),
            *[F.lit(0).cast("bigint").alias(c) for c in AUDIT_COLUMNS[2:]])
        rows = rows.unionByName(zero.join(rows.select("run_date"), "run_date", "left_anti"))
    overwrite_partitions(rows, audit_path, ("run_date",))
    return read_written(spark, audit_path, AUDIT_COLUMNS, schema=AUDIT_SCHEMA)


def _apply_batches(spark, target_path, batches, audit_path, key_run="run_date"):
    result = W.upsert_into_table(spark, batches, target_path, scratch_path(spark, "load-work"),
                                 run_col=key_run)
    return write_audit(spark, result.counts, audit_path)


def run_status(spark: SparkSession, folder: str, target_path: str | None = None,
               audit_path: str | None = None) -> DataFrame:
    """Apply every landed run to the target in date order and report each
    run's outcome and counts as an audit table."""
    path = target_from_history(spark, folder, target_path)
    audit = audit_path or scratch_path(spark, "load-audit")
    batches = read_table(spark, folder, "bar_batches")
    return _apply_batches(spark, path, batches, audit)


def backfill_target(spark: SparkSession, folder: str, start_date: str = BACKFILL_START,
                    target_path: str | None = None,
                    audit_path: str | None = None) -> DataFrame:
    """Rebuild the target from nothing with every landed run since ``start_date``."""
    path = target_path or scratch_path(spark, "backfill-target")
    W.create_target_if_absent(spark, path)
    audit = audit_path or scratch_path(spark, "backfill-audit")
    batches = (read_table(spark, folder, "bar_batches")
               .where(F.col("run_date") >= F.lit(start_date).cast("date")))
    _apply_batches(spark, path, batches, audit)
    return W.read_target(spark, path)


def target_as_of_run(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The target as it stood right after ``run_date``: the history snapshot
    with every landed run up to that date applied in order."""
    batches = (read_table(spark, folder, "bar_batches")
               .where(F.col("run_date") <= F.lit(run_date).cast("date")))
    return M.apply_runs(history(spark, folder), batches).select(*BAR_COLUMNS)


def upsert_hourly(spark: SparkSession, staging: DataFrame, path: str, work_path: str) -> W.UpsertResult:
    """Apply runs of hourly bars to the stored hourly target, by symbol and start time."""
    staging = staging.withColumn("event_date", F.col("event_datetime").cast("date"))
    return W.upsert_into_table(spark, staging, path, work_path, key=KEY_INTRADAY,
                               columns=HOURLY_TARGET_COLUMNS, schema=HOURLY_TARGET_SCHEMA)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return W.read_target(spark, path, INTRADAY_COLUMNS, HOURLY_TARGET_SCHEMA)


def upsert_intraday_bars(spark: SparkSession, folder: str, target_path: str | None = None) -> DataFrame:
    """Hourly batches loaded run after run into a stored hourly target keyed by
    symbol and bar start time (later runs' values win, first stamps stay).
    A later call with the same ``target_path`` merges into what is there."""
    path = target_path or scratch_path(spark, "hourly-target")
    W.create_target_if_absent(spark, path, HOURLY_TARGET_SCHEMA)
    upsert_hourly(spark, read_table(spark, folder, "intraday_batches"), path, scratch_path(spark, "hourly-work"))
    return read_hourly(spark, path)


def intraday_to_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The final hourly target rolled up into daily bars per symbol."""
    from marketbars.operators.bars import roll_up_bars
    return roll_up_bars(upsert_intraday_bars(spark, folder)).select(*BAR_COLUMNS)
