"""Nearest neighbours by cosine with a forest of hash-prefix trees.

Every tree gives each vector a long string of bits, one for each of its own random
hyperplanes, and keeps the strings as a sorted array, in which all that share a prefix
stand together.  A query descends to its longest matching prefix in every tree, then all
trees ascend together, one bit at a time, and each step's new candidates are scored.

A neighbour with cosine s shares a bit with chance 1 - arccos(s) / pi.  So the score of
the last of the neighbours found tells how likely a better one still hides in all trees,
and the ascent ends once that chance is small.  Close neighbours end it early; where the
nearest are hardly nearer than the rest, it goes on to the short prefixes, at worst to
the root, which holds every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import SHARD_ROWS, matrix, meet_in_shards, one_row_each, parts_for, shards_for, usable_vectors

BLOCK_QUERIES = 2048
BITS = 32


@dataclass(frozen=True)
class Search:
    """``count``: neighbours for each query; ``trees``: sorted arrays in the forest; ``missed``: largest
    chance that a neighbour as near as the last one found is in no tree's candidates; ``seed``: of the
    hyperplanes."""

    count: int = 5
    trees: int = 128
    missed: float = 0.05
    seed: int = 7


def hash_strings(vectors: np.ndarray, rules: Search) -> np.ndarray:
    """For each tree and vector, the bits that tell the vector's side of the tree's hyperplanes."""
    planes = np.random.default_rng(rules.seed).standard_normal((vectors.shape[1], rules.trees * BITS), np.float32)
    out = np.empty((rules.trees, len(vectors)), np.uint32)
    for at in range(0, len(vectors), 2048):
        sides = vectors[at:at + 2048].astype(np.float32) @ planes > 0
        out[:, at:at + 2048] = np.packbits(sides, axis=1).view(">u4").T
    return out


class Forest:
    """The sorted arrays over a shard's different directions, with the smallest ids of each."""

    def __init__(self, part: pa.Table, rules: Search):
        ids, self.units = _directions(part)
        self.rules = rules
        copies = np.ascontiguousarray(self.units).view(np.dtype((np.void, 8 * max(1, self.units.shape[1])))).ravel()
        _, first, self.group = np.unique(copies, return_index=True, return_inverse=True)
        order = np.lexsort((ids, self.group))
        starts = np.searchsorted(self.group[order], np.arange(len(first)))
        rank = np.arange(len(order)) - starts[self.group[order]]
        order = order[rank <= rules.count]  # a query takes no more of one direction, and may be one of them itself
        self.ids, self.starts = ids[order], np.searchsorted(self.group[order], np.arange(len(first) + 1))
        self.units = self.units[first]
        strings = hash_strings(self.units, rules)
        self.orders = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.strings = np.take_along_axis(strings, self.orders.astype(np.int64), axis=1)

    def ranges(self, strings: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, where the strings that share its first ``bits`` bits begin and end."""
        low = strings >> np.uint32(BITS - bits) << np.uint32(BITS - bits) if bits else np.zeros_like(strings)
        high = low | np.uint32((1 << BITS - bits) - 1)
        begin, end = np.empty(strings.shape, np.int64), np.empty(strings.shape, np.int64)
        for tree, own in enumerate(self.strings):
            begin[tree] = np.searchsorted(own, low[tree], "left")
            end[tree] = np.searchsorted(own, high[tree], "right")
        return begin, end

    def nearest(self, own_id: int, unit: np.ndarray, found: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of the best rows among the directions ``found``, the query itself left out."""
        if len(found) > self.rules.count + 1:
            floor = np.partition(scores, len(scores) - self.rules.count - 1)[len(scores) - self.rules.count - 1]
            found = found[scores >= floor - 1e-9]
        width = min(len(unit), self.units.shape[1])
        exact = (self.units[found, :width] * unit[:width]).sum(axis=1)  # the same for a row beside any others
        times = self.starts[found + 1] - self.starts[found]
        places = np.repeat(self.starts[found + 1] - np.cumsum(times), times) + np.arange(times.sum())
        ids, exact = self.ids[places], np.repeat(exact, times)
        others = ids != own_id
        ids, exact = ids[others], exact[others]
        best = np.lexsort((ids, -exact))[:self.rules.count]
        return ids[best], exact[best]

    def longest(self, strings: np.ndarray) -> np.ndarray:
        """For each tree and query, how many leading bits the best matching string shares."""
        shared = np.zeros(strings.shape, np.int64)
        for tree, own in enumerate(self.strings):
            at = np.searchsorted(own, strings[tree])
            for side in (np.maximum(at - 1, 0), np.minimum(at, len(own) - 1)):
                differ = np.frexp((own[side] ^ strings[tree]).astype(np.float64))[1]
                shared[tree] = np.maximum(shared[tree], BITS - differ)
        return shared

    def search(self, ids: np.ndarray, units: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The nearest rows of each query."""
        strings = hash_strings(units, self.rules)
        width = min(units.shape[1], self.units.shape[1])
        nothing = np.zeros(0, np.int64), np.zeros(0)
        seen, best = {}, [nothing] * len(ids)
        # the ascent starts where a quarter of the trees have a match
        level = np.sort(self.longest(strings), axis=0)[-(self.rules.trees // 4 + 1)] if len(self.units) else np.full(len(ids), -1)
        for bits in range(BITS, -1, -1):
            rising = np.flatnonzero(level == bits)
            if not len(rising):
                continue
            begin, end = self.ranges(strings[:, rising], bits)
            for i, a, b in zip(rising.tolist(), begin.T.tolist(), end.T.tolist()):
                met = np.zeros(len(self.units), bool)
                met[np.concatenate([own[x:y] for own, x, y in zip(self.orders, a, b)]) if bits else slice(None)] = True
                found, scores = seen.pop(i, nothing)
                met[found] = False
                new = np.flatnonzero(met)
                found = np.concatenate([found, new])
                scores = np.concatenate([scores, self.units[new, :width] @ units[i, :width]])
                best[i] = self.nearest(int(ids[i]), units[i], found, scores)
                near = best[i][1]
                enough = self.enough_bits(near[-1]) if len(near) == self.rules.count else 0
                if bits > enough:
                    seen[i] = found, scores
                    level[i] = bits - max(1, (bits - enough) // 2)  # better neighbours may yet raise what is enough
        return best

    def enough_bits(self, cosine: float) -> int:
        """Longest prefix at which a row at this cosine is among the candidates with the wanted chance."""
        same = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        in_one_tree = 1 - self.rules.missed ** (1 / self.rules.trees)
        return BITS if same == 1 else int(min(BITS, np.log(in_one_tree) / np.log(max(same, 1e-9))))


def _directions(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Each id with its vector at length 1; zero vectors have no direction and are left out."""
    part = one_row_each(part.select(["id", "vector"]))
    vectors = matrix(part)
    largest = np.abs(vectors).max(axis=1, initial=0)
    some = largest > 0
    vectors = vectors[some] / largest[some, None]  # squares of very large or small components stay in range
    return part.column("id").to_numpy()[some], vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def nearest_neighbours(table: DataFrame, is_query, rules: Search = Search(), shard_rows: int = SHARD_ROWS,
                       block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The nearest rows of ``table`` (vec_id, embedding) for its rows where column ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision: highest first, ties by
    smaller vec_id, the query's own id left out.  All rows are indexed; scores are exact, and each neighbour is
    found with a chance of at least 1 - ``rules.missed``, taken over the choice of hyperplanes.

    Rows with a null id or vector, with a component that is null or not finite, and zero vectors take no part.
    Of rows with one id, the same one counts everywhere.  A shorter vector counts as ending in zeros.  Where fewer
    rows exist than asked for, all are returned; an empty table gives none.
    """
    rows, queries = usable_vectors(table), usable_vectors(table.where(is_query))
    blocks = parts_for(queries.count(), block_queries)
    queries = queries.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("place"), "*")

    def answer(forest: Forest, block: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, units = _directions(block)
        found = forest.search(ids, units)
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(f[0]) for f in found])), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                ["query_id", "vec_id", "score"])

    met = meet_in_shards(rows, queries, lambda part: Forest(part, rules), answer, "query_id long, vec_id long, score double",
                         shards_for(table, shard_rows))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rules.count)
            .select("query_id", "rank", "vec_id", "score"))
