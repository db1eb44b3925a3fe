"""Spark-native engine for daily market price bars.

The package rolls trade prints up into open/high/low/close/volume bars,
normalises recorded REST aggregate responses into a typed bar table,
upserts batches into a date-partitioned bar target (one run, a backfill or
a stream), and checks closing prices against per-symbol thresholds to build
alert, digest and audit tables.  Everything is expressed with DataFrames and
Spark SQL so Catalyst plans, prunes and partitions the work.
"""

__all__ = ["schema", "session"]
