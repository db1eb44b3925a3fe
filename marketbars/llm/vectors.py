"""Let every query vector meet every row of a large table of vectors.

Rows are dealt over shards of bounded size, and each query is sent to every shard.  A
task reads a shard's rows once, indexes them, and answers the queries that follow block
by block, so its memory holds one shard and one block whatever the tables' sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 16


def usable_vectors(table: DataFrame, *others: str, vector: str = "embedding") -> DataFrame:
    """id, ``others`` and vector of the rows where none of these is null and every component is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = table.where(F.col(vector).isNotNull() & finite)
    for column in ("vec_id", *others):
        rows = rows.where(F.col(column).isNotNull())
    return rows.select(F.col("vec_id").cast("long").alias("id"), *others, F.col(vector).alias("vector"))


def parts_for(count: int, each: int) -> int:
    """How many parts of about ``each`` rows hold ``count`` rows."""
    return max(1, -(-count // each))


def shards_for(table: DataFrame, shard_rows: int) -> int:
    """Shards of at most about ``shard_rows`` rows, and enough of them to keep a small table's cores busy."""
    count = table.count()
    return max(parts_for(count, shard_rows), min(table.sparkSession.sparkContext.defaultParallelism, parts_for(count, 1024)))


def matrix(part: pa.Table) -> np.ndarray:
    """Column ``vector`` in double precision; vectors shorter than the longest end in zeros."""
    column = part.column("vector").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def one_row_each(part: pa.Table) -> pa.Table:
    """The rows in order of id, each id once: of several rows, the one whose text form is smallest."""
    part = part.take(pa.array(np.argsort(part.column("id").to_numpy(), kind="stable")))
    ids = part.column("id").to_numpy()
    first = np.concatenate([[True], ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, bool)
    if first.all():
        return part
    starts = np.flatnonzero(first)
    keep = [a if b - a == 1 else a + min(range(b - a), key=lambda i: str(part.slice(a + i, 1).to_pylist()))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]
    return part.take(pa.array(keep))


def runs_of(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """Tables of neighbouring rows that agree on the integer columns ``keys``."""
    held: list[pa.RecordBatch] = []
    before = None
    for batch in batches:
        columns = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist()] if batch.num_rows else []
        for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
            now = tuple(columns[:, a].tolist())
            if held and now != before:
                yield before, pa.Table.from_batches(held)
                held = []
            before = now
            held.append(batch.slice(a, b - a))
    if held:
        yield before, pa.Table.from_batches(held)


def meet_in_shards(rows: DataFrame, queries: DataFrame, index: Callable[[pa.Table], object],
                   answer: Callable[[object, pa.Table], Iterator[pa.RecordBatch]], schema: str,
                   shards: int) -> DataFrame:
    """``answer(index(shard), block)`` for each shard of ``rows`` and each block of ``queries``.

    ``queries`` has the columns of ``rows`` and its own, with ``block`` and ``place`` telling
    which queries come together and in which order.  Rows with the same id share a shard.
    """
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(-1).alias("block"),
                      F.lit(0).alias("place"), *rows.columns)
    sent = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, at = None, None
        for (shard, block), part in runs_of(batches, "shard", "block"):
            if block < 0:
                ready, at = index(part), shard
            elif at == shard:
                yield from answer(ready, part)

    return (own.unionByName(sent, allowMissingColumns=True).repartition(shards, "shard")
            .sortWithinPartitions("shard", "block", "place").mapInArrow(run, schema))
