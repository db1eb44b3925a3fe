"""Loads that a crash cannot leave half done.

A load notes its intent beside the target before anything else: where it stages its rows
and which runs they belong to.  It then swaps the staged partitions in, writes the runs'
ledger rows and closes the note.  Whoever loads next first finishes what is open: a load
whose stage is whole is committed again, which changes nothing that was in place, and
gets its ledger rows; one that died earlier has changed nothing and is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Row
from pyspark.sql import functions as F

from marketbars.plans.loads import write_audit
from marketbars.session import scratch_path
from marketbars.sinks import warehouse as W
from marketbars.sinks.tables import overwrite_partitions
from marketbars.sinks.tables import read_table as read_written

INTENTS = "work STRING, ledger STRING, rejects STRING, runs ARRAY<STRING>, state STRING, intent STRING"


def _note(spark: SparkSession, target: str, intent: Row, state: str) -> None:
    row = spark.createDataFrame([intent], INTENTS).withColumn("state", F.lit(state))
    overwrite_partitions(row, f"{target.rstrip('/')}-intents", ("intent",))


def _load(spark: SparkSession, target: str, intent: Row, staging: DataFrame | None) -> None:
    result = W.upsert_into_table(spark, staging, target, intent.work)
    overwrite_partitions(result.rejected, intent.rejects, ("run_date",))
    write_audit(spark, result.counts, intent.ledger, runs=tuple(intent.runs))
    _note(spark, target, intent, "done")


def finish_loads(spark: SparkSession, target: str) -> None:
    """Finish or drop the loads of ``target`` that a crash interrupted."""
    log = read_written(spark, f"{target.rstrip('/')}-intents", schema=INTENTS)
    for intent in log.where("state = 'open'").collect():
        if W.is_staged(spark, intent.work):
            _load(spark, target, intent, None)
        else:
            _note(spark, target, intent, "dropped")


def load_runs(spark: SparkSession, staging: DataFrame, target: str, ledger: str, rejects: str, runs: tuple[str, ...]) -> None:
    """Upsert ``staging``, with the ledger row of each of ``runs`` and the rejected rows by run."""
    finish_loads(spark, target)
    intent = Row(work=scratch_path(spark, "load"), ledger=ledger, rejects=rejects, runs=list(runs), state="open", intent=uuid.uuid4().hex)
    _note(spark, target, intent, "open")
    _load(spark, target, intent, staging)
