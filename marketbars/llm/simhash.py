"""Near-duplicate texts by SimHash, found with the binary Golay code.

Two 64-bit fingerprints that differ in at most three bits agree on one of four
16-bit segments, and one half of the other 48 bits holds at most one difference.
The perfect Golay code puts every 23-bit word within three bits of exactly one
codeword.  Words one bit apart share a codeword, or one finds the other's among
the codewords of its own one-bit changes, of which there are at most six.  So a
fingerprint is filed under its segment and its half's codeword, looked up under
all of them, and every pair that meets this way is verified bit by bit.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import scratch_path

from .arrays import starts_of, text_slices
from .components import connected_components

MAX_BITS = 3
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
GOLAY = 0b110001110101


def fingerprint_texts(texts: list[bytes], words_each: int = 3, seed: int = 42) -> np.ndarray:
    """SimHash of each UTF-8 text's word shingles, repeats included.

    A text with fewer words than a shingle is one shingle of all its words; a
    text without words has fingerprint zero.
    """
    hashes: list[int] = []
    sizes = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        line = b" ".join(text.translate(LOWER).split())
        if not line:
            continue
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
        begins, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(line)]
        before = len(hashes)
        hashes += [digest(line[a:b], seed) for a, b in zip(begins, ends[words_each - 1:] or [len(line)])]
        sizes[i] = len(hashes) - before
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, starts_of(sizes[some])[:-1], axis=0, dtype=np.int32)
        major = (2 * ones > sizes[some][:, None]).astype(np.uint8)
        out[some] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
    return out


PRINTS = "doc_id long, text_hash long, fingerprint long"


def fingerprints(docs: DataFrame, words_each: int = 3, seed: int = 42) -> DataFrame:
    """doc_id, a hash of the text that tells rows of one doc_id apart, and the fingerprint
    of the whole text, as signed longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, max_bytes=2 << 20):
            found = fingerprint_texts([t.as_buffer().to_pybytes() for t in texts], words_each, seed)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text).alias("text_hash")).mapInArrow(run, PRINTS)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Of 23-bit polynomials divided by the code's generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


def _error_patterns() -> np.ndarray:
    """For each remainder the one change of at most three bits that causes it."""
    one = 1 << np.arange(23)
    two = one[:, None] ^ one
    changes = np.unique(np.concatenate([[0], one, two.ravel(), (two[:, :, None] ^ one).ravel()]))
    table = np.zeros(2048, np.int64)
    table[_remainders(changes)] = changes
    return table


@functools.cache
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each upper half of a word, and the change that each remainder tells of."""
    return _remainders(np.arange(4096, dtype=np.int64) << 11), _error_patterns()


def codewords(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the codeword nearest to each 23-bit word."""
    upper, changes = _decoder()
    return (words ^ changes[upper[words >> 11] ^ words & 2047]) >> 11


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints: row of the fingerprint, key, and whether it is filed
    under that key or only looked up there."""
    rows, keys, filed = [], [], []
    flips = np.concatenate([[0], 1 << np.arange(23)])
    for segment in range(4):
        low = np.uint64(16 * segment)
        exact = (prints >> low & np.uint64(0xFFFF)).astype(np.int64)
        rest = prints & ((np.uint64(1) << low) - np.uint64(1)) | (prints >> low >> np.uint64(16)) << low
        for half in range(2):
            word = (rest >> np.uint64(24 * half) & np.uint64(0x7FFFFF)).astype(np.int64)
            near = codewords(word[:, None] ^ flips)
            own = near[:, 0].copy()
            near.sort(axis=1)
            new = np.ones(near.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :-1]
            row, column = np.nonzero(new)
            code = near[row, column]
            rows.append(row)
            keys.append(((2 * segment + half) << 28) + (exact[row] << 12) + code)
            filed.append(code == own[row])
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(filed)


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` do.

    Grows one group at a time and drops what it has reached, so a dense group of
    n fingerprints gives n - 1 links and takes little more than n comparisons.
    """
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                found = left[near]
                links.append((np.full(len(found), one, np.uint64), found))
                reached += list(found)
                left = left[~near]
    return links


def _group_links(prints: np.ndarray, key: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links among the distinct fingerprints of one key.

    All of them share the key's 16 bits.  The other 48, cut in four, have an equal quarter
    wherever at most three bits differ; so a large group is compared quarter by quarter,
    and fingerprints that have nothing else in common never meet.
    """
    if len(prints) <= 256 or max_bits > 3:
        return _spanning_links(prints, max_bits)
    low, links = np.uint64(16 * (key >> 29)), []
    rest = prints & ((np.uint64(1) << low) - np.uint64(1)) | (prints >> low >> np.uint64(16)) << low
    for quarter in range(4):
        part = rest >> np.uint64(12 * quarter) & np.uint64(0xFFF)
        order = np.argsort(part, kind="stable")
        for some in np.split(prints[order], np.flatnonzero(np.diff(part[order])) + 1):
            links += _spanning_links(some, max_bits)
    return links


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints with the same key; rows come sorted by key."""
    names = ["a", "b"]

    def links(keys: np.ndarray, prints: np.ndarray, filed: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        sizes = np.diff(starts)
        found = []
        for step in range(1, 8):  # small groups: each row with the one `step` further on
            at = np.repeat(starts[:-1], np.where(sizes <= 8, np.maximum(sizes - step, 0), 0))
            at = at + np.arange(len(at)) - np.repeat(*_first_of(at))
            a, b = prints[at], prints[at + step]
            near = (np.bitwise_count(a ^ b) <= max_bits) & (a != b) & (filed[at] | filed[at + step])
            found.append((a[near], b[near]))
        for group in np.flatnonzero(sizes > 8):
            found += _group_links(np.unique(prints[starts[group]:starts[group + 1]]), int(keys[starts[group]]), max_bits)
        a, b = (np.concatenate([f[i] for f in found]).view(np.int64) for i in (0, 1))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names)

    held = None
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        rows[1] = rows[1].view(np.uint64)
        rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        last = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
        held = [x[last:] for x in rows]
        if last:
            yield from links(*(x[:last] for x in rows))
    if held is not None and len(held[0]):
        yield from links(*held)


def _first_of(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first of each run of equal values, and the runs' lengths."""
    first = np.concatenate([[0], np.flatnonzero(np.diff(runs)) + 1]) if len(runs) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(runs)))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect just the distinct values of column ``fingerprint``
    that chains of pairs within ``max_bits`` connect.  At most three bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("keys find differences of at most three bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), 4096):
                some = values[at:at + 4096]
                row, key, filed = search_keys(some)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(some[row].view(np.int64)), pa.array(filed)], ["key", "print", "filed"])

    return (prints.where("fingerprint is not null").select("fingerprint").distinct()
            .mapInArrow(keyed, "key long, print long, filed boolean")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: _linked(batches, max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words_each: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links reach, for every row; repeated rows stay.  Null and
    empty texts have fingerprint zero and link like any other.  A row without a
    doc_id names no group: it gets the group of the others with its fingerprint,
    or null.  An empty table gives no rows.

    Documents with equal fingerprints count once in the search.
    """
    return _grouped(docs, words_each, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, words_each: int, max_bits: int) -> DataFrame:
    """The fingerprints of all rows with the component_id of each."""
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, words_each).write.parquet(path)
    prints = spark.read.schema(PRINTS).parquet(path)
    named = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = link_fingerprints(named, max_bits)
    for side in ("a", "b"):
        links = links.join(named.withColumnRenamed("fingerprint", side), side).drop(side).withColumnRenamed("first_id", f"{side}_id")
    reached = connected_components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    groups = named.join(reached, named.first_id == reached.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left")


def drop_near_duplicates(docs: DataFrame, words_each: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest doc_id, with all its
    columns.  Of rows with the same doc_id and text one stays; rows without a doc_id
    stay unless another such row has their text."""
    groups = _grouped(docs.select("doc_id", "text"), words_each, max_bits)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("extra_id"), "text_hash").distinct()
    # a doc_id may stand for several texts, of which only some are extra
    same = (docs["doc_id"] == extra["extra_id"]) & (F.xxhash64(docs["text"].cast("string")) == extra["text_hash"])
    return docs.join(extra, same, "left_anti").dropDuplicates(["doc_id", "text"])
