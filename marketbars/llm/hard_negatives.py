"""Hard negatives for anchors, with score bounds from a spanning tree of the anchors.

A row's score for an anchor is the inner product of their vectors.  Two anchors' scores
for one row differ by at most the anchors' distance times the row's norm.  So a minimum
spanning tree links the anchors of a block, and a row's score at a parent bounds its
score at the child.  Only rows whose bounds reach what is looked for are scored anew;
the others pass their bounds, widened, on to the next anchor.

The positives of an anchor, the best rows of its own label, set a window for each of
them, and the negatives are the best rows of other labels inside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.session import scratch_path

from .vectors import SHARD_ROWS, matrix, meet_in_shards, one_row_each, parts_for, shards_for, usable_vectors

BLOCK_ANCHORS = 1024
#: Largest squared norm: up to it, inner products are exact in double precision.
MAX_SQUARE = 2.0 ** 52


@dataclass(frozen=True)
class Mining:
    """``positives``: rows of the same label for each anchor; ``negatives``: rows of other labels for
    each positive, scored from ``low`` to ``high`` per cent of it; ``scale``: what components are
    multiplied by before they are rounded down to integers."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    scale: int = 256


@dataclass
class Shard:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray


def _whole_numbers(part: pa.Table, scale: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Each id's row, its vector in whole numbers, and its norm; without vectors too long to score exactly."""
    part = one_row_each(part)
    vectors = np.floor(matrix(part) * scale)
    squares = (vectors * vectors).sum(axis=1)
    short = squares <= MAX_SQUARE
    return part.filter(pa.array(short)), vectors[short], np.sqrt(squares[short])


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree, as the order to visit the vectors in, the place of each one's parent in
    that order (-1 for the first), and the distance to it.

    A vector's largest subtree comes last, so that few vectors wait for children at any time.
    """
    n = len(vectors)
    squares = (vectors * vectors).sum(axis=1)
    parent, reach, out = np.full(n, -1), np.full(n, np.inf), np.ones(n, bool)
    joined = []
    at = 0
    for _ in range(n):
        joined.append(at)
        out[at] = False
        gap = np.sqrt(np.maximum(squares + squares[at] - 2 * (vectors @ vectors[at]), 0))
        nearer = out & (gap < reach)
        reach[nearer], parent[nearer] = gap[nearer], at
        at = int(np.argmin(np.where(out, reach, np.inf)))
    size, children = np.ones(n, int), [[] for _ in range(n)]
    for i in reversed(joined[1:]):
        size[parent[i]] += size[i]
        children[parent[i]].append(i)
    order, waiting = [], joined[:1]
    while waiting:
        i = waiting.pop()
        order.append(i)
        waiting += sorted(children[i], key=size.__getitem__, reverse=True)
    order = np.array(order, int)
    place = np.empty(n, int)
    place[order] = np.arange(n)
    up = parent[order]
    return order, np.where(up < 0, -1, place[up]), np.where(up < 0, 0.0, reach[order])


def _link_block(part: pa.Table, scale: int) -> pa.Table:
    part, vectors, _ = _whole_numbers(part, scale)
    order, parent, distance = spanning_tree(vectors)
    part = part.take(pa.array(order))
    return (part.append_column("place", pa.array(np.arange(len(order)), pa.int32()))
            .append_column("parent", pa.array(parent, pa.int32())).append_column("distance", pa.array(distance)))


def _products(shard: Shard, some: np.ndarray, vector: np.ndarray) -> np.ndarray:
    width = min(len(vector), shard.vectors.shape[1])
    if 3 * len(some) > len(shard.ids):  # most rows: cheaper than picking them out
        return (shard.vectors[:, :width] @ vector[:width])[some]
    return shard.vectors[some, :width] @ vector[:width]


def _bounded(shard: Shard, block: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor in tree order: its place, its vector, and bounds of all rows' scores.  The
    caller tightens the bounds in place where it scores a row."""
    vectors = np.floor(matrix(block) * scale)
    parents, gaps = block.column("parent").to_numpy(), block.column("distance").to_numpy()
    children = np.bincount(parents[parents >= 0], minlength=len(parents))
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i, (parent, gap) in enumerate(zip(parents.tolist(), gaps.tolist())):
        if parent < 0:
            least = shard.vectors[:, :vectors.shape[1]] @ vectors[i, :shard.vectors.shape[1]]
            most = least.copy()
        else:
            slack = shard.norms * (gap * (1 + 1e-9) + 1e-6) if gap else 0.0  # equal anchors share scores
            least, most = known[parent][0] - slack, known[parent][1] + slack
            children[parent] -= 1
            if not children[parent]:
                del known[parent]
        if children[i]:
            known[i] = least, most
        yield i, vectors[i], least, most


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(scores) > 4 * count:
        floor = np.partition(scores, len(scores) - count)[len(scores) - count]
        some = np.flatnonzero(scores >= floor)
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _nth_largest(values: np.ndarray, n: int) -> float:
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -np.inf


def _rescore(shard: Shard, vector: np.ndarray, least: np.ndarray, most: np.ndarray, wanted: np.ndarray) -> None:
    some = np.flatnonzero(wanted & (least != most))
    least[some] = most[some] = _products(shard, some, vector)


def _positives(shard: Shard, block: pa.Table, rules: Mining) -> Iterator[pa.RecordBatch]:
    found = []
    ids, labels = block.column("id").to_pylist(), block.column("label").to_pylist()
    for i, vector, least, most in _bounded(shard, block, rules.scale):
        own = (shard.labels == labels[i]) & (shard.ids != ids[i])
        _rescore(shard, vector, least, most, own & (most >= _nth_largest(least[own], rules.positives)))
        some = np.flatnonzero(own & (least == most))
        best = some[_best(least[some], shard.ids[some], rules.positives)]
        found.append((np.full(len(best), ids[i]), shard.ids[best], least[best].astype(np.int64)))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                     ["anchor_id", "positive_id", "positive_score"])


def _negatives(shard: Shard, block: pa.Table, rules: Mining) -> Iterator[pa.RecordBatch]:
    found = []
    ids, labels, positives = (block.column(c).to_pylist() for c in ("id", "label", "positives"))
    for i, vector, least, most in _bounded(shard, block, rules.scale):
        other = shard.labels != labels[i]
        windows = [(p["positive_id"], p["positive_score"], -(-rules.low * p["positive_score"] // 100),
                    rules.high * p["positive_score"] // 100) for p in positives[i]]
        wanted = np.zeros(len(other), bool)
        for _, _, low, high in windows:
            inside = other & (least >= low) & (most <= high)  # as many sure rows set the least score to beat
            wanted |= other & (least <= high) & (most >= max(low, _nth_largest(least[inside], rules.negatives)))
        _rescore(shard, vector, least, most, wanted)
        for positive, score, low, high in windows:
            some = np.flatnonzero(other & (least == most) & (least >= low) & (least <= high))
            best = some[_best(least[some], shard.ids[some], rules.negatives)]
            same = np.ones(len(best), np.int64)
            found.append((ids[i] * same, positive * same, score * same, shard.ids[best], least[best].astype(np.int64)))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                     ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine_hard_negatives(table: DataFrame, is_anchor, rules: Mining = Mining(), shard_rows: int = SHARD_ROWS,
                        block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives from ``table`` (vec_id, embedding, label) for the rows where column ``is_anchor`` holds.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score;
    higher scores first, ties by smaller vec_id.  The result is exact.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part, nor
    do vectors so long that double precision can't score them exactly.  Of rows with one id, the same one
    counts everywhere.  A shorter vector counts as ending in zeros.  An anchor without other rows of its label,
    or without negatives in a window, has no rows there; an empty table gives none.
    """
    spark = table.sparkSession
    shards = shards_for(table, shard_rows)
    rows = usable_vectors(table, "label")
    anchors = usable_vectors(table.where(is_anchor), "label")
    blocks = parts_for(anchors.count(), block_anchors)
    linked = f"block int, {', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, place int, parent int, distance double"
    path = scratch_path(spark, "anchor-trees")
    (anchors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "*")
     .groupBy("block").applyInArrow(lambda part: _link_block(part, rules.scale), linked).write.parquet(path))
    trees = spark.read.schema(linked).parquet(path)

    def index(part: pa.Table) -> Shard:
        part, vectors, norms = _whole_numbers(part.select(["id", "label", "vector"]), rules.scale)
        return Shard(part.column("id").to_numpy(), part.column("label").to_numpy(), vectors, norms)

    def first(found: DataFrame, count: int, score: str, other: str, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    positives = first(meet_in_shards(rows, trees, index, lambda s, b: _positives(s, b, rules),
                                     "anchor_id long, positive_id long, positive_score long", shards),
                      rules.positives, "positive_score", "positive_id", "anchor_id")
    path = scratch_path(spark, "anchor-positives")
    (positives.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
     .write.parquet(path))
    known = spark.read.schema("anchor_id long, positives array<struct<positive_id: long, positive_score: long>>").parquet(path)
    asked = trees.join(known, trees.id == known.anchor_id, "left").drop("anchor_id").withColumn(
        "positives", F.coalesce("positives", F.array().cast(known.schema["positives"].dataType)))
    negatives = meet_in_shards(rows, asked, index, lambda s, b: _negatives(s, b, rules),
                               "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", shards)
    return first(negatives, rules.negatives, "negative_score", "negative_id", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
