"""Grammar compression of token ids: an archive that decodes any document by itself.

Each document's ids end with an end id.  Documents stand in ascending order of
their number and are gathered into shards of at least half a million ids.  In a shard,
frequent pairs of neighbouring ids are replaced by new symbols, again and again
(Re-Pair), so a shard is a short sequence of symbols and a table of rules.  The
length that every symbol expands to is stored with the rules, so a reader finds
and expands the symbols of one document, or of any range of ids, without the rest.

The archive is a Parquet table with one row for each shard, which any store that
Spark writes to can hold, and a lost executor's shards are simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrays import starts_of, take_runs, text_slices
from .encoding import ENCODED_BYTES, text_encoder

SHARD_IDS = 1 << 19
#: Pairs seen less often in a shard than this stay as they are.
LEAST_PAIRS = 12
ARCHIVE = ("part int, first_id long, doc_ids array<long>, doc_lengths array<long>, first_rule int, "
           "symbols binary, rules binary, rule_lengths binary")
#: Bits for a position in a shard; 32 more hold the pair while symbols have 16 bits.
PLACE_BITS = 31


def compress(ids: np.ndarray, first_rule: int, end_id: int,
             least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols until none is left that stands
    ``least`` times, or until 16 bits have no free symbol.

    Every round replaces a pair wherever it is more frequent than the pairs that
    overlap it.  Pairs that were too rare stay so while their symbols do, so a round
    counts only pairs near changes.  ``end_id`` is in no pair, so no symbol reaches
    over the end of a document.  Returns the symbols and a table of rules; rule i
    stands for symbol ``first_rule + i``.
    """
    symbols, rules, free = ids.astype(np.uint16), [], (1 << 16) - first_rule
    ends = symbols == end_id
    live = np.flatnonzero(~(ends[:-1] | ends[1:]))
    while free and len(live):
        keys = symbols[live].astype(np.uint64)
        keys <<= 16
        keys |= symbols[live + 1]
        keys <<= PLACE_BITS
        keys |= live.astype(np.uint64)
        keys.sort()
        pairs = (keys >> PLACE_BITS).astype(np.uint32)
        starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]))
        counts = np.diff(starts)
        chosen = np.flatnonzero(counts >= least)
        if len(chosen) > free:
            chosen = np.sort(chosen[np.argsort(-counts[chosen], kind="stable")[:free]])
        places, lengths = take_runs(keys, starts, chosen)
        places = (places & ((1 << PLACE_BITS) - 1)).astype(np.int64)
        weight = np.zeros(len(symbols) + 1, np.int32)
        weight[places] = np.repeat(counts[chosen], lengths)
        which = np.zeros(len(symbols), np.int32)
        which[places] = np.repeat(np.arange(len(chosen), dtype=np.int32), lengths)
        peak = weight[:-1] > 0
        peak &= weight[:-1] >= weight[1:]
        peak[1:] &= weight[1:-1] >= weight[:-2]
        at = np.flatnonzero(peak)
        # neighbouring peaks are equal: take every other one
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        number = which[at]
        if not len(at):
            break
        used = np.bincount(number, minlength=len(chosen)) > 0
        both = pairs[starts[chosen[used]]]
        rules.append(np.stack([both >> 16, both & 0xFFFF], axis=1).astype(np.uint16))
        symbols[at] = (1 << 16) - free + (np.cumsum(used) - 1)[number]
        free -= int(used.sum())
        fresh, keep = np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
        fresh[at], keep[at + 1] = True, False
        symbols, fresh, frequent = symbols[keep], fresh[keep], weight[:-1][keep] > 0
        ends = symbols == end_id
        live = np.flatnonzero((fresh[:-1] | fresh[1:] | frequent[:-1]) & ~(ends[:-1] | ends[1:]))
    return symbols, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint16)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append((1 if left < first_rule else lengths[left - first_rule])
                       + (1 if right < first_rule else lengths[right - first_rule]))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    whole: list[bytes] = []
    for left, right in rules.tolist():
        whole.append((left.to_bytes(2, "little") if left < first_rule else whole[left - first_rule])
                     + (right.to_bytes(2, "little") if right < first_rule else whole[right - first_rule]))
    ids = np.concatenate([np.arange(first_rule, dtype=np.uint16), np.frombuffer(b"".join(whole), "<u2")])
    starts = starts_of(np.concatenate([np.ones(first_rule, np.int64), lengths]))
    return take_runs(ids, starts, symbols)[0]


def read_range(shard: dict, start: int, length: int) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of one row of the archive, expanding
    only the symbols that hold them."""
    first_rule = shard["first_rule"]
    symbols, rules, lengths = unpack(shard)
    ends = np.cumsum(np.concatenate([np.ones(first_rule, np.int64), lengths])[symbols])
    lo = np.searchsorted(ends, start, side="right")
    hi = np.searchsorted(ends, start + length) + 1
    before = ends[lo - 1] if lo else 0
    return expand(symbols[lo:hi], rules, lengths, first_rule)[start - before:start - before + length]


def unpack(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(shard["symbols"], "<u2"), np.frombuffer(shard["rules"], "<u2").reshape(-1, 2),
            np.frombuffer(shard["rule_lengths"], "<u4"))


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                  shard_ids: int = SHARD_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write the archive to the new folder ``path``.

    A null text is an empty one: only its end id is stored.  Rows without a
    doc_id come first, rows that share one stand next to each other.  An empty
    table gives an archive without shards.  ``tokenizer`` is a tokenizers file
    with fewer than 65,536 ids, which every executor can read.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        if encoder.vocabulary >= 1 << 16:
            raise ValueError(f"{tokenizer} has {encoder.vocabulary} ids; an archive holds ids of 16 bits")
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            nonlocal first
            doc_ids, lengths, ids = ([x for h in held for x in h[0]], np.concatenate([h[1] for h in held]),
                                     np.concatenate([h[2] for h in held]))
            held.clear()
            symbols, rules = compress(ids, encoder.vocabulary, end_id)
            row = {"part": part, "first_id": first, "doc_ids": doc_ids, "doc_lengths": lengths.tolist(),
                   "first_rule": encoder.vocabulary, "symbols": symbols.tobytes(), "rules": rules.tobytes(),
                   "rule_lengths": rule_lengths(rules, encoder.vocabulary).tobytes()}
            first += len(ids)
            return pa.RecordBatch.from_pylist([row], schema=ARCHIVE_ARROW)

        for rows, texts in text_slices(batches, max_bytes=ENCODED_BYTES):
            ids, lengths = encoder.encode(texts)
            ids = np.insert(ids.astype(np.uint16), np.cumsum(lengths), end_id)
            doc_ids, starts = rows.column(0).to_pylist(), starts_of(lengths + 1)
            cuts = np.flatnonzero(np.diff(starts[:-1] // shard_ids)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(doc_ids)]):
                held.append((doc_ids[a:b], lengths[a:b] + 1, ids[starts[a]:starts[b]]))
                if sum(len(h[2]) for h in held) >= shard_ids:
                    yield shard()
        if held:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .orderBy("doc_id", F.xxhash64("text")).mapInArrow(shards, ARCHIVE).write.parquet(path))


ARCHIVE_ARROW = pa.schema([
    ("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("first_rule", pa.int32()), ("symbols", pa.binary()),
    ("rules", pa.binary()), ("rule_lengths", pa.binary())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Decode an archive: doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32, the checksum of its ids as little-endian unsigned 32-bit integers."""
    archive = spark.read.schema(ARCHIVE).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = expand(*unpack(shard), shard["first_rule"]).astype("<u4")
                starts = starts_of(np.array(shard["doc_lengths"]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(starts) - 1, shard["part"], np.int32)),
                    pa.array(shard["doc_ids"], pa.int64()), pa.array(starts[:-1] + shard["first_id"]),
                    pa.array(np.diff(starts)),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64()),
                ], names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    # one row for each task that wrote, so at most as many as the archive has files
    ids = archive.groupBy("part").agg(F.max(
        F.col("first_id") + F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ids.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (archive.select(*[f.name for f in archive.schema])
            .mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
