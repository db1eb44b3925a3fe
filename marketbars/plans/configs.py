"""Config jobs: current versions, watchlists, thresholds, validation, diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.session import scratch_path
from marketbars.sinks.tables import overwrite_table
from marketbars.sources import configs as C
from marketbars.sources.tables import read_table


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_configs(read_table(spark, folder, "watch_configs"))


def latest_config_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The version of each config name that a run uses now."""
    return C.latest_versions(_parsed(spark, folder)).select(
        "config_name", "config_id", "updated_at", "versions")


def watchlist_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every version's symbol list as rows, in list order."""
    return C.watchlist_entries(_parsed(spark, folder))


def threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every version's bounds as rows, in document order."""
    return C.threshold_entries(_parsed(spark, folder)).drop("entry")


def config_validation(spark: SparkSession, folder: str,
                      quarantine_path: str | None = None) -> DataFrame:
    """Versions an alert run cannot trust, with sorted reasons; written to a
    quarantine table."""
    problems = C.validation_problems(_parsed(spark, folder))
    path = quarantine_path or scratch_path(spark, "config-quarantine")
    overwrite_table(problems, path)
    return spark.read.parquet(path).select("config_id", "config_name", "problems")


def config_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols added or dropped and bounds moved between consecutive versions."""
    parsed = _parsed(spark, folder).where("is_object")
    w = Window.partitionBy("config_name").orderBy("updated_at", "config_id")
    pairs = (parsed.select("config_id", F.lag("config_id").over(w).alias("previous_config_id"))
             .where(F.col("previous_config_id").isNotNull()))
    stocks = (C.watchlist_entries(parsed).where(F.col("exchange_symbol").isNotNull())
              .select("config_id", "exchange_symbol").distinct())
    cur = pairs.join(stocks, "config_id")
    prev = pairs.join(stocks.withColumnRenamed("config_id", "previous_config_id"),
                      "previous_config_id")
    added = cur.join(prev, ["config_id", "previous_config_id", "exchange_symbol"],
                     "left_anti").withColumn("change", F.lit("added"))
    dropped = prev.join(cur, ["config_id", "previous_config_id", "exchange_symbol"],
                        "left_anti").withColumn("change", F.lit("dropped"))
    bounds = C.threshold_entries(parsed).select(
        "config_id", "exchange_symbol",
        C.bound_value(F.col("entry"), "min").alias("lo"),
        C.bound_value(F.col("entry"), "max").alias("hi"))
    prev_bounds = bounds.select(F.col("config_id").alias("previous_config_id"),
                                "exchange_symbol", F.col("lo").alias("plo"),
                                F.col("hi").alias("phi"))
    moved = (pairs.join(bounds, "config_id")
             .join(prev_bounds, ["previous_config_id", "exchange_symbol"])
             .where(~F.col("lo").eqNullSafe(F.col("plo")) | ~F.col("hi").eqNullSafe(F.col("phi")))
             .select("config_id", "previous_config_id", "exchange_symbol")
             .withColumn("change", F.lit("bounds_changed")))
    cols = ["config_id", "previous_config_id", "exchange_symbol", "change"]
    return added.select(*cols).unionByName(dropped.select(*cols)).unionByName(
        moved.select(*cols)).distinct()
