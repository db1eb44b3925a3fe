"""Upsert a batch into a relational table over JDBC, in one transaction.

The batch is written in parallel by the executors to a per-run staging table
(``DataFrame.write.jdbc`` with ``batchsize``); the update of matched keys and
the insert of new ones then run as two statements committed together on one
connection, and the staging table is dropped.  If either statement fails the
transaction is rolled back and the target keeps its earlier rows exactly.

The statements follow the upsert rules of ``operators.merge``: a key carried
once by the batch updates every matching row's seven measures (stamps stay);
a key carried several times and present in the target changes nothing; rows
with a null key part, or whose key the target lacks, are appended.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from marketbars.schema import BAR_COLUMNS, MEASURES

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"unsafe table name {name!r}")
    return name


def upsert_statements(target: str, staging: str,
                      key: tuple[str, str] = ("exchange_symbol", "event_date")) -> list[str]:
    """The UPDATE and INSERT statements (portable SQL, correlated subqueries)."""
    t, s = _check(target), _check(staging)
    same = " AND ".join(f"s.{k} = {t}.{k}" for k in key)
    sets = ", ".join(f"{m} = (SELECT s.{m} FROM {s} s WHERE {same})" for m in MEASURES)
    update = (f"UPDATE {t} SET {sets} "
              f"WHERE (SELECT COUNT(*) FROM {s} s WHERE {same}) = 1")
    cols = ", ".join(BAR_COLUMNS)
    scols = ", ".join(f"s.{c}" for c in BAR_COLUMNS)
    nulls = " OR ".join(f"s.{k} IS NULL" for k in key)
    match = " AND ".join(f"x.{k} = s.{k}" for k in key)
    insert = (f"INSERT INTO {t} ({cols}) SELECT {scols} FROM {s} s "
              f"WHERE {nulls} OR NOT EXISTS (SELECT 1 FROM {t} x WHERE {match})")
    return [update, insert]


def jdbc_upsert(spark: SparkSession, staging: DataFrame, url: str, target: str, run_id: str,
                properties: dict[str, str] | None = None, batch_size: int = 10_000,
                write_partitions: int = 8) -> None:
    """Write ``staging`` to ``{target}_stage_{run_id}``, then update and insert
    into ``target`` in one transaction and drop the staging table."""
    props = dict(properties or {})
    stage = _check(f"{target}_stage_{re.sub(r'[^A-Za-z0-9_]', '_', run_id)}")
    (staging.select(*BAR_COLUMNS).repartition(write_partitions).write
     .option("batchsize", batch_size).jdbc(url, stage, mode="overwrite", properties=props))
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in upsert_statements(target, stage):
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
        conn.setAutoCommit(True)
        drop = conn.createStatement()
        drop.executeUpdate(f"DROP TABLE {stage}")
        drop.close()
    finally:
        conn.close()


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, _check(table), properties=properties or {}).select(*BAR_COLUMNS)
