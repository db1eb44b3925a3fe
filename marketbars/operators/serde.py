"""Batches as text: JSON lines one row per line, and column-oriented documents.

JSON lines keep every field (nulls written as ``null``), dates as
``yyyy-MM-dd``, zone-less timestamps as ISO-8601 with microseconds, and
doubles exactly (NaN as the string ``"NaN"``), so a batch read back with the
declared schema equals the batch written.

A column-oriented document holds one object per column mapping row labels
to values (``{"close_price": {"0": 150.0, "1": 235.0}, ...}``).  Decoding
explodes each column's map into (label, value) pairs and regroups them by
label, which is linear in the document size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: the row as a JSON object with every field."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("line"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines files (one object per line)."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema; unknown fields are ignored and
    missing fields read as null."""
    return (spark.read.schema(schema).options(**JSON_OPTIONS)
            .option("mode", "PERMISSIVE").json(path))


def parse_json_lines(lines: DataFrame, schema: T.StructType, column: str = "line") -> DataFrame:
    """Parse a column of JSON lines with a declared schema."""
    parsed = F.from_json(F.col(column), schema, JSON_OPTIONS)
    return lines.select(parsed.alias("r")).select("r.*")


def decode_column_batches(docs: DataFrame, schema: T.StructType, doc_col: str = "doc",
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode column-oriented documents into one row per (document, label).

    ``schema`` lists the columns and their types; each column's object is
    parsed as ``map<string, type>``.  Output: ``carry`` columns, ``row_label``
    and the schema's columns (null where a column lacks the label).
    """
    doc_schema = T.StructType([T.StructField(f.name, T.MapType(T.StringType(), f.dataType))
                               for f in schema.fields])
    parsed = docs.select(*carry, F.from_json(F.col(doc_col), doc_schema, JSON_OPTIONS).alias("d"))
    names = [f.name for f in schema.fields]

    def cells(column: T.StructField):
        """One struct per entry of a column's object, with nulls for the other columns."""
        return F.transform(F.coalesce(F.map_entries(f"d.{column.name}"), F.array()), lambda e: F.struct(
            e["key"].alias("row_label"),
            *[(e["value"] if f.name == column.name else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in schema.fields]))

    pieces = (parsed.select(*carry, F.explode(F.concat(*[cells(f) for f in schema.fields])).alias("cell"))
              .select(*carry, "cell.row_label", *[F.col(f"cell.{n}").alias(n) for n in names]))
    grouped = pieces.groupBy(*carry, "row_label").agg(
        *[F.first(f.name, ignorenulls=True).alias(f.name) for f in schema.fields])
    return grouped.select(*[F.col(f.name) for f in schema.fields], *carry, "row_label")
