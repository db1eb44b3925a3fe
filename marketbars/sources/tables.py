"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet file or directory per table).

    Known tables are read with their declared schema so types never depend on
    inference; Parquet then prunes columns and pushes filters into the scan.
    """
    # hand-edited documents may repeat a key; the last one holds
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
