"""Streaming loads into the bar target and the daily bar table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from marketbars.operators import bars as B
from marketbars.operators import merge as M
from marketbars.plans.defaults import LOAD_TIME
from marketbars.plans.loads import AUDIT_COLUMNS, target_from_history
from marketbars.schema import BAR_COLUMNS, BAR_SCHEMA, MEASURES
from marketbars.session import scratch_path
from marketbars.sinks import warehouse as W
from marketbars.sinks.tables import overwrite_partitions
from marketbars.sinks.tables import read_table as read_written
from marketbars.streaming.common import read_landed_stream, run_until_caught_up
from marketbars.streaming.prints import keep_summary_current


LANDED_SCHEMA = StructType([*BAR_SCHEMA.fields, StructField("run_date", DateType()),
                            StructField("epoch_id", IntegerType())])
PERIOD_SCHEMA = ("exchange_symbol STRING, event_date DATE, period_start TIMESTAMP_NTZ, trading_volume BIGINT, "
                 "volume_weighted_average_price DOUBLE, open_price DOUBLE, close_price DOUBLE, highest_price DOUBLE, "
                 "lowest_price DOUBLE, number_of_transactions BIGINT, traded_value DOUBLE")


def _keep_base(spark: SparkSession, target: str, dates: DataFrame, base: str, epoch_id: int) -> None:
    """Save the target's rows of dates that no earlier batch touched.  Dates are
    recorded after their rows, so a replay saves them again from an unchanged target."""
    known = read_written(spark, f"{base}-dates", schema="event_date DATE, epoch_id INT").select(
        F.col("event_date").alias("known"))
    fresh = dates.join(known, F.col("event_date").eqNullSafe(F.col("known")), "left_anti").persist()
    if not fresh.isEmpty():
        overwrite_partitions(W.touched_rows(W.read_target(spark, target), fresh), base, ("event_date",))
        overwrite_partitions(fresh.withColumn("epoch_id", F.lit(epoch_id)), f"{base}-dates", ("epoch_id",))
    fresh.unpersist()


def incremental_upsert(spark: SparkSession, folder: str, target_path: str | None = None,
                       root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply landed daily batches onto the bar target as they arrive.

    Landed rows are stored by event date, and the target's rows of each touched date as
    they stood before the stream.  Each micro-batch reads only the dates that its runs
    touch, and folds all stored runs of those onto the rows, in ascending run order.  So a run may land in
    several files, late or after newer runs, and the target is what applying the runs
    in order gives.  Rows that their run already has change nothing, and a replayed
    batch writes the same partitions again.  The audit table has a row for each run;
    its counts cover the dates that the run touches.
    """
    root = root or scratch_path(spark, "incremental-upsert")
    target = target_from_history(spark, folder, target_path or f"{root}/target")
    landed, run_dates, base, audit = f"{root}/landed", f"{root}/run-dates", f"{root}/base", f"{root}/audit"
    columns = [*BAR_COLUMNS, "run_date"]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        runs = batch.select(F.col("run_date").alias("run")).distinct()
        of_runs = F.col("run_date").eqNullSafe(F.col("run"))
        stored = read_written(spark, landed, schema=LANDED_SCHEMA)
        held = W.touched_rows(stored.where(F.col("epoch_id") < epoch_id), batch).join(runs, of_runs, "left_semi")
        overwrite_partitions(batch.select(*columns).exceptAll(held.select(*columns))
                             .withColumn("epoch_id", F.lit(epoch_id)), landed, ("event_date", "epoch_id"))
        overwrite_partitions(batch.select("run_date", "event_date").distinct().withColumn("epoch_id", F.lit(epoch_id)),
                             run_dates, ("epoch_id",))
        dates = (read_written(spark, run_dates, schema="run_date DATE, event_date DATE, epoch_id INT")
                 .where(F.col("epoch_id") <= epoch_id).join(runs, of_runs, "left_semi").select("event_date").distinct().persist())
        if not dates.isEmpty():
            _keep_base(spark, target, dates, base, epoch_id)
            before = W.touched_rows(read_written(spark, base, BAR_COLUMNS, schema=BAR_SCHEMA), dates)
            stored = read_written(spark, landed, schema=LANDED_SCHEMA).where(F.col("epoch_id") <= epoch_id)
            staging = W.touched_rows(stored.select(*columns), dates)
            plan = M.plan_runs(before, staging)
            overwrite_partitions(M.apply_runs(before, staging, plan=plan).select(*BAR_COLUMNS), target, ("event_date",))
            counts = M.run_counts(before, staging, plan).join(runs, of_runs, "left_semi")
            overwrite_partitions(counts.withColumn("status", F.lit("success")).select(*AUDIT_COLUMNS), audit, ("run_date",))
        dates.unpersist()

    stream = read_landed_stream(spark, folder, "bar_batches", max_files_per_trigger)
    run_until_caught_up(stream, apply, f"{root}/checkpoint")
    return W.read_target(spark, target)


def streaming_trade_bars(spark: SparkSession, folder: str, load_time: str = LOAD_TIME,
                         root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily bars current while trade prints stream in.

    A correction replaces the print it corrects, wherever that stood, and late prints count
    toward their own date.  The bar table holds one row for each symbol and date with a valid
    print; each micro-batch replaces the dates it touches.
    """
    root = root or scratch_path(spark, "streaming-trade-bars")
    bars = f"{root}/bars"

    def roll_up(prints: DataFrame) -> DataFrame:
        return B.with_load_time(B.roll_up(prints, "day", key_name="event_date", key_type="date"),
                                load_time, "event_date").select(*BAR_COLUMNS)

    keep_summary_current(spark, folder, root, bars, roll_up, BAR_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return read_written(spark, bars, BAR_COLUMNS, schema=BAR_SCHEMA)


def streaming_bars_by_timespan(spark: SparkSession, folder: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep minute, hour and day bars current while trade prints stream in.

    Prints are only ever rolled up into minutes.  A late or corrected print has its minute
    computed again, and the hours and days of that date are combined from stored minutes.
    Returns the bars of all three tables, told apart by ``timespan``.
    """
    root = root or scratch_path(spark, "bars-by-timespan")
    longer = {f"{root}/{span}": partial(B.combine_bars, timespan=span) for span in ("hour", "day")}
    keep_summary_current(spark, folder, root, f"{root}/minute", partial(B.partial_bars, timespan="minute"), PERIOD_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger, timespan="minute", derived=longer)
    levels = [read_written(spark, f"{root}/{span}", schema=PERIOD_SCHEMA)
              .select(F.lit(span).alias("timespan"), "exchange_symbol", "period_start", *MEASURES) for span in ("minute", "hour", "day")]
    return reduce(DataFrame.unionByName, levels)
