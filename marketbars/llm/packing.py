"""Pack tokenised documents into training sequences without padding.

Spark splits the documents; each task packs blocks of a few million ids by
shortest-pack-first over the block's length histogram.  Lengths are placed
longest first, each into the packs that hold least so far, and equal packs are
kept as one pattern with a count, so the work follows the number of different
lengths.  Documents then take their places in the patterns by rank among the
documents of their length.

A block opens just as many sequences as its ids fill: full ones, and for the rest
one sequence for each power of two in it.  A length that fits into no open pack is
cut to fill the shortest, so that no sequence needs padding.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import starts_of, text_slices
from .encoding import ENCODED_BYTES, text_encoder

BLOCK_IDS = 4 << 20
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_length long")


def pack_histogram(counts: np.ndarray, size: int) -> tuple[np.ndarray, list[int]]:
    """Place ``counts[n]`` documents of each length n < ``size``.

    Returns the placements and the length of every sequence.  A placement is
    (length, first rank, count, start in the document, piece length, first
    sequence, offset there): ranks and sequences count up together.
    """
    total = int((counts * np.arange(len(counts))).sum())
    full, rest = divmod(total, size)
    tails = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    packs = [(-size, 0, full, 0)] if full else []  # room (negative), first sequence, count, filled
    packs += [(-room, full + i, 1, 0) for i, room in enumerate(tails)]
    heapq.heapify(packs)
    runs = [(-n, n, 0, int(c), 0) for n, c in enumerate(counts.tolist()) if n and c]
    heapq.heapify(runs)
    placed = []
    while runs:
        left, length, rank, waiting, start = heapq.heappop(runs)
        room, sequence, open_packs, filled = heapq.heappop(packs)
        piece, n = min(-left, -room), min(waiting, open_packs)
        placed.append((length, rank, n, start, piece, sequence, filled))
        if waiting > n:
            heapq.heappush(runs, (left, length, rank + n, waiting - n, start))
        if piece < -left:
            heapq.heappush(runs, (left + piece, length, rank, n, start + piece))
        if open_packs > n:
            heapq.heappush(packs, (room, sequence + n, open_packs - n, filled))
        if piece < -room:
            heapq.heappush(packs, (room + piece, sequence, n, filled + piece))
    return np.array(placed, np.int64).reshape(-1, 7), [size] * full + tails


def pack_block(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces for documents of these lengths, as columns document, start, length,
    sequence and offset, and the length of every sequence.  Each whole multiple of
    ``size`` at a document's start fills sequences of its own."""
    whole, rest = lengths // size, lengths % size
    doc = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(doc)) - np.repeat(starts_of(whole)[:-1], whole)
    own = np.stack([doc, nth * size, np.full(len(doc), size), np.arange(len(doc)), np.zeros(len(doc), np.int64)], 1)
    counts = np.bincount(rest, minlength=size)
    placed, sizes = pack_histogram(counts, size)
    times = placed[:, 2]
    step = np.arange(times.sum()) - np.repeat(starts_of(times)[:-1], times)
    length, rank, _, start, piece, sequence, offset = np.repeat(placed, times, axis=0).T
    by_length = np.argsort(rest, kind="stable")
    doc = by_length[starts_of(counts)[length] + rank + step]
    shared = np.stack([doc, whole[doc] * size + start, piece, len(own) + sequence + step, offset], 1)
    return np.concatenate([own, shared]), np.concatenate([np.full(len(own), size), sizes]).astype(np.int64)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0,
                   block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row for each piece of each document of ``docs`` (doc_id, text).

    A document is its text's ids and ``end_id``; a null or empty text is the end id
    alone.  ``size`` is a power of two.  Repeated rows are documents of their own.
    Sequence numbers are unique in the result, with gaps between tasks.  An empty
    table gives no rows.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = text_encoder(tokenizer), TaskContext.get().partitionId() << 33
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            nonlocal first
            doc_ids = pa.concat_arrays([h[0] for h in held])
            lengths, ids = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
            held.clear()
            found, sizes = pack_block(lengths, size)
            doc, start, length, sequence, offset = found.T
            begin = starts_of(lengths)[doc] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            out = [doc_ids.take(pa.array(doc)), *map(pa.array, (start, length)), pa.array(sums, pa.int64()),
                   *map(pa.array, (lengths[doc], first + sequence, offset, sizes[sequence]))]
            first += len(sizes)
            return pa.RecordBatch.from_arrays(out, names=[c.split()[0] for c in PIECES.split(", ")])

        for rows, texts in text_slices(batches, max_bytes=ENCODED_BYTES):
            ids, lengths = encoder.encode(texts)
            held.append((rows.column(0), lengths + 1,
                         np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")))
            del rows, texts, ids, lengths  # a block takes memory of its own
            if sum(len(h[2]) for h in held) >= block_ids:
                yield block()
        if held:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)
