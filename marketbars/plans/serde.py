"""Serialisation jobs: batches to and from JSON lines, and set concatenation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import serde as S
from marketbars.plans.defaults import RUN_DATE
from marketbars.schema import BAR_COLUMNS, BATCH_SCHEMA
from marketbars.session import scratch_path
from marketbars.sources.tables import read_table

BATCH_ORDER = ("run_date",) + BAR_COLUMNS


def _run(spark, folder, run_date):
    return (read_table(spark, folder, "bar_batches")
            .where(F.col("run_date") == F.lit(run_date).cast("date")))


def bars_to_json(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                 output_path: str | None = None) -> DataFrame:
    """Write one run's batch as JSON lines files and return the lines written."""
    path = output_path or scratch_path(spark, "batch-json")
    S.write_json_lines(_run(spark, folder, run_date).select(*BATCH_ORDER), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def restore_batch(spark: SparkSession, path: str) -> DataFrame:
    """A batch read back from JSON lines with the declared eleven columns."""
    return S.read_json_lines(spark, path, BATCH_SCHEMA).select(*BAR_COLUMNS, "run_date")


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stored bars and hourly landed bars in one set, by column name;
    columns one side lacks are null and repeats are kept."""
    daily = read_table(spark, folder, "bar_history")
    hourly = read_table(spark, folder, "intraday_batches")
    out = daily.unionByName(hourly, allowMissingColumns=True)
    return out.select(*BAR_COLUMNS, "event_datetime", "run_date")
