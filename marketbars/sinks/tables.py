"""Partitioned Parquet tables written idempotently.

Every writer here either replaces a whole table or replaces only the
partitions present in the written DataFrame (dynamic partition overwrite), so
re-running a job for the same run or date rewrites the same partitions instead
of appending duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a write of a table to ``path`` has finished.  Files without the
    marker that ends a write are what a crash left, and do not count."""
    return path_exists(spark, f"{path}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is at ``path``.  Tables that only ever get single partitions
    have no marker of their own, for each partition appears whole."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _clustered(df: DataFrame, partition_by: tuple[str, ...], cluster: bool) -> DataFrame:
    """Gather each output partition's rows before writing, so that a small
    partition becomes one file; adaptive execution splits a large one."""
    return df.hint("rebalance", *partition_by) if partition_by and cluster else df


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                    cluster: bool = True) -> None:
    """Replace the whole table at ``path``."""
    writer = (_clustered(df, partition_by, cluster).write.mode("overwrite")
              .option("partitionOverwriteMode", "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...],
                         cluster: bool = True) -> None:
    """Replace only the partitions that ``df`` holds rows for (idempotent per key)."""
    (_clustered(df, partition_by, cluster).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_rows(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Add files to the table at ``path``; those that it has stay as they are."""
    _clustered(df, partition_by, True).write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one partition of the table at ``path``, also by no rows at all."""
    (df.drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/{column}={value}"))


def read_table(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None,
               schema=None) -> DataFrame:
    """Read a written table back, columns in the given order (partition columns
    come back last from Parquet, so callers pass the canonical order).

    With a ``schema`` nothing is inferred, and a table that received no rows
    (a partitioned write of nothing leaves no files) reads as empty.
    """
    if schema is not None and not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    return df.select(*columns) if columns else df
