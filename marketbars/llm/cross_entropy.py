"""Rank documents by how much better a target model predicts them than a background model.

Two bigram models share one vocabulary and one smoothing; one counts the target
documents, the other the whole corpus.  A document's score is the mean difference of
their losses over its words (Moore and Lewis): the lower, the closer to the target.

Every word and every pair of words counts, however rare.  The models are as large as
the corpus, so no task holds one: the texts are cut into slices, each slice sends its own
counts to the tasks that add them up, and gets back the sums of just what it asked for.
Words and pairs are told apart by 63 bits of a hash.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import scratch_path

from .arrays import run_sums, split_words, starts_of, text_slices

MARKS = ".,;:!?\"'()"
#: Stands before the first word of a text.
START = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Words of the corpus for each task that adds up counts.
WORDS_EACH = 2_000_000


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, their bytes of equal weight side by side."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _asked(codes: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Keys of a slice's words, of the words as history, and of its pairs; and where among
    them each place of the texts has its word, its history and its pair.  Only the keys
    of words are odd."""
    n = len(hashes)
    before = np.concatenate([[n], codes])[:-1]
    before[first[:-1][np.diff(first) > 0]] = n
    pairs, pair = np.unique(before * (n + 1) + codes, return_inverse=True)
    history = np.append(hashes, START) * MIX
    old, new = np.divmod(pairs, n + 1)
    even = np.concatenate([history, history[old] + hashes[new]]) & ~np.uint64(1)
    return np.concatenate([hashes | np.uint64(1), even]), (codes, before + n, pair + 2 * n + 1)


SLICE = "slice string, ids array<long>, lengths binary, target binary, codes binary, hashes binary, n_target long, n long"
ASKED = "part long, slice string, keys binary, target binary, background binary"
SUMS = "slice string, part long, target binary, background binary, words long"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as codes of words, many texts to a row."""
    for rows, texts in text_slices(batches, max_bytes=10 << 20):
        codes, words, first = split_words(texts)
        words = pc.utf8_lower(pc.utf8_trim(words, MARKS)).dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False)[codes].astype(np.int32)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
        target, lengths = rows.column(2).to_numpy(zero_copy_only=False).astype(bool), np.diff(first)
        yield pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().hex]), pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
            *(pa.array([_packed(x)], pa.binary()) for x in (lengths, target, codes, hashes)),
            pa.array([int(lengths[target].sum())]), pa.array([len(codes)])], _names(SLICE))


def _read_slice(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = _unpacked(row["lengths"], np.int64)
    return _unpacked(row["codes"], np.int32).astype(np.int64), starts_of(lengths), _unpacked(row["hashes"], np.uint64)


def _add_up(asked: pa.Table) -> pa.Table:
    """Sums over all slices for one range of keys, in the order in which each slice asked."""
    keys = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    first = starts_of(np.array([len(k) for k in keys]))
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = []
    for name in ("target", "background"):
        counts = np.concatenate([_unpacked(c, np.int64) for c in asked[name].to_pylist()])
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)[place]
        sums.append(pa.array([_packed(total[a:b]) for a, b in zip(first, first[1:])], pa.binary()))
    words = np.zeros(len(keys), np.int64)
    words[0] = (distinct & np.uint64(1)).sum()
    return pa.table([asked["slice"], asked["part"], *sums, pa.array(words)], _names(SUMS))


def score_by_cross_entropy(docs: DataFrame, targets: DataFrame, weight: float = 20.0) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by models of the documents named in
    ``targets`` (doc_id) and of all documents.

    ``weight``: how many words of history count as much as the model without history.
    Losses are means over the words; a null or empty text has none and scores 0.
    Without targets, the target model knows only the vocabulary.  Repeated rows count
    as often as they stand there; an empty table gives no rows.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str, schema: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = targets.select(F.col("doc_id").cast("long")).distinct().withColumn("target", F.lit(True))
    # both sides grow with the corpus, so the targets are never sent whole to every task
    docs = docs.join(marked.hint("merge"), "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    slices = stored(docs.mapInArrow(_slices, SLICE), "word-codes", SLICE)
    totals = np.array([n or 0 for n in slices.agg(F.sum("n_target"), F.sum("n")).first()])
    parts = int(totals[1]) // WORDS_EACH + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // max(parts, 2))
        for row in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            codes, first, hashes = _read_slice(row)
            keys, places = _asked(codes, first, hashes)
            target = np.repeat(_unpacked(row["target"], np.bool_), np.diff(first))
            order = np.argsort(keys)
            keys = keys[order]
            counts = [sum(np.bincount(p[which], minlength=len(keys)) for p in places)[order] for which in (target, slice(None))]
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            filled = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _, _ in filled]), pa.array([row["slice"]] * len(filled)),
                pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in filled], pa.binary()),
                *(pa.array([_packed(c[a:b]) for _, a, b in filled], pa.binary()) for c in counts)], _names(ASKED))

    asked = slices.select("slice", "lengths", "target", "codes", "hashes").mapInArrow(ask, ASKED)
    sums = stored(asked.groupBy("part").applyInArrow(_add_up, SUMS), "word-sums", SUMS)
    vocabulary = sums.agg(F.sum("words")).first()[0] or 0

    def score(own: pa.Table, sums: pa.Table) -> pa.Table:
        row, sums = own.to_pylist()[0], sums.sort_by("part")
        codes, first, hashes = _read_slice(row)
        keys, (word, history, pair) = _asked(codes, first, hashes)
        order, n, means = np.argsort(keys), np.diff(first), []
        for name, total in zip(("target", "background"), totals):
            count = np.empty(len(keys))
            count[order] = np.concatenate([_unpacked(s, np.int64) for s in sums[name].to_pylist()])
            single = (count[word] + 1) / (total + vocabulary)
            losses = -np.log((count[pair] + weight * single) / (count[history] + weight))
            means.append(run_sums(losses, first) / np.maximum(n, 1))
        return pa.table([pa.array(row["ids"], pa.int64()), *map(pa.array, (n, *means, means[0] - means[1]))], _names(SCORES))

    own = slices.select("slice", "ids", "lengths", "codes", "hashes")
    return own.groupBy("slice").cogroup(sums.drop("words").groupBy("slice")).applyInArrow(score, SCORES)
