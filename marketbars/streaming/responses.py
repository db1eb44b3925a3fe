"""Recorded API responses ingested as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.plans.defaults import LOAD_TIME
from marketbars.plans.ingest import BAR_OUTPUT
from marketbars.session import scratch_path
from marketbars.schema import TABLE_SCHEMAS
from marketbars.sinks.tables import overwrite_partitions
from marketbars.sinks.tables import read_table as read_written
from marketbars.sources import responses as R
from marketbars.streaming.common import read_landed_stream, run_until_caught_up


def streaming_response_ingest(spark: SparkSession, folder: str, load_time: str = LOAD_TIME,
                              root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Canonical daily bars and a quarantine from responses as they land.

    A response landed twice is kept once by streaming de-duplication on
    ``response_id`` (its state holds one id per distinct response).  Each
    micro-batch writes its bars and rejects into partitions keyed by batch id,
    so a replayed batch rewrites rather than repeats them.
    """
    root = root or scratch_path(spark, "streaming-responses")
    bars_path, quarantine = f"{root}/bars", f"{root}/quarantine"
    stream = (read_landed_stream(spark, folder, "api_responses", max_files_per_trigger)
              .where(F.col("timespan") == "day")
              .dropDuplicates(["response_id"]))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        bars = R.response_bars(batch, load_time).withColumn("epoch_id", F.lit(epoch_id))
        overwrite_partitions(bars, bars_path, ("epoch_id",))
        rejected = (R.classify(batch)
                    .join(R.with_parsed_body(batch).where(R.usable()).select("response_id"),
                          "response_id", "left_anti")
                    .withColumn("epoch_id", F.lit(epoch_id)))
        overwrite_partitions(rejected, quarantine, ("epoch_id",))
        batch.unpersist()

    run_until_caught_up(stream, sink, f"{root}/checkpoint")
    written = (R.response_bars(spark.createDataFrame([], TABLE_SCHEMAS["api_responses"]),
                               load_time)
               .withColumn("epoch_id", F.lit(0).cast("int")))
    return read_written(spark, bars_path, BAR_OUTPUT, schema=written.schema)
