"""Group spelling variants: words of a corpus that differ by one character.

Letters are hashed to a few symbols, which turns the vocabulary into fewer, reduced
words.  One edit changes a reduced word by one edit at most.  So each word looks up its
reduced form's whole one-edit neighbourhood among the reduced words of the vocabulary.
With few symbols that neighbourhood is small; what meets by chance is told apart on the
original words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import scratch_path

from .arrays import split_words as split_runs
from .arrays import starts_of, text_slices
from .vectors import parts_for

#: Letters are hashed to so many symbols.
SYMBOLS = 6
#: Text whose words a task counts before it sends the counts on.
COUNTED_BYTES = 8 << 20
#: Bits of the filter that drops keys of no known word.  Its size is fixed; a full one only lets more through.
FILTER_BITS = 25
#: Words that one task looks up.
TASK_WORDS = 1 << 15
#: Odd, so that division by it is a multiplication, modulo 2 to the 64th.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def count_words(docs: DataFrame) -> DataFrame:
    """word and n, its number of places in the whole texts of ``docs`` (text).

    A word is an unbroken run of the letters A to Z and U+00C0 to U+00FF, of which only A to Z are lower-cased.
    Null and empty texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, max_bytes=COUNTED_BYTES):
            codes, words, _ = split_runs(_letters_only(texts))
            times = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words, pa.array(times)], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return counts.where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


#: For each byte of UTF-8 its lower case if it is a letter, else a space.  U+00C0 to U+00FF are 0xC3 and one byte more.
LETTERS = np.array([b if 97 <= b <= 122 or b == 0xC3 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def _letters_only(texts: pa.Array) -> pa.Array:
    """The texts with a space for every byte that is part of no word."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    out = LETTERS[raw]
    second = np.flatnonzero(raw[:-1] == 0xC3) + 1
    out[second] = raw[second]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(out))


def _reduced(words: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols (from 1) of all words' characters, and where each word starts."""
    texts = words.to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = points * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(41)
    return mixed % np.uint64(symbols) + np.uint64(1), starts_of(np.fromiter(map(len, texts), np.int64, len(texts)))


def reduced_keys(words: pa.Array, symbols: int = SYMBOLS) -> np.ndarray:
    """A number for each word's reduced form: its symbols as digits, modulo 2 to the 64th."""
    return _prefixes(*_reduced(words, symbols))[2]


def _powers(most: int) -> np.ndarray:
    """BASE to the powers 0 to ``most``, modulo 2 to the 64th."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(most, BASE))])


def _prefixes(digits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place value of each character, value of the characters before it, and each word's whole value."""
    place = np.arange(len(digits)) - np.repeat(starts[:-1], np.diff(starts))
    worth = _powers(int(place.max(initial=0)))[place]
    total = np.concatenate([[np.uint64(0)], np.cumsum(digits * worth, dtype=np.uint64)])
    return worth, total[:-1] - np.repeat(total[starts[:-1]], np.diff(starts)), total[starts[1:]] - total[starts[:-1]]


def neighbourhoods(words: pa.Array, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Row of a word and key of a reduced word, for all within one edit of the word's own; each pair once."""
    digits, starts = _reduced(words, symbols)
    worth, before, whole = _prefixes(digits, starts)
    row = np.repeat(np.arange(len(words)), np.diff(starts))
    after = whole[row] - before  # this character and those behind it
    every = np.arange(1, symbols + 1, dtype=np.uint64)
    keys = np.concatenate([
        before + (after - digits * worth) * INVERSE,  # without the character
        ((whole[row] - digits * worth)[:, None] + every * worth[:, None]).ravel(),  # another one in its place, or the same
        ((before + after * BASE)[:, None] + every * worth[:, None]).ravel(),  # one more before it
        (whole[:, None] + every * _powers(int(np.diff(starts).max(initial=0)))[np.diff(starts)][:, None]).ravel()])  # one more at the end
    rows = np.concatenate([row, np.repeat(row, symbols), np.repeat(row, symbols), np.repeat(np.arange(len(words)), symbols)])
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])]) if len(rows) else np.zeros(0, bool)
    return rows[new], keys[new]


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _known_slots(vocabulary: DataFrame, symbols: int) -> np.ndarray:
    """A bit for every slot that the reduced form of some word falls into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            known[_slots(reduced_keys(batch.column(0), symbols))] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(known).tobytes()])], ["bits"])

    known = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for part in vocabulary.select("word").mapInArrow(run, "bits binary").toLocalIterator():
        known |= np.frombuffer(part.bits, np.uint8)
    return known


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """word, near and near_n for all words of ``vocabulary`` (word, n; each once) that differ by exactly one
    inserted, deleted or replaced character.  Every pair stands once in each direction."""
    context = vocabulary.sparkSession.sparkContext
    slots = context.broadcast(_known_slots(vocabulary, symbols))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(reduced_keys(batch.column(0), symbols).view(np.int64)), *batch.columns],
                                             ["key", "near", "near_n"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = slots.value
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                words = batch.column(0).slice(at, 4096)
                rows, keys = neighbourhoods(words, symbols)
                slot = _slots(keys)
                met = (known[slot >> 3] << (slot & 7).astype(np.uint8) & 128).astype(bool)
                yield pa.RecordBatch.from_arrays([pa.array(keys[met].view(np.int64)), words.take(pa.array(rows[met]))], ["key", "word"])

    known = vocabulary.select("word", "n").mapInArrow(filed, "key long, near string, near_n long")
    spread = max(context.defaultParallelism, parts_for(vocabulary.count(), TASK_WORDS))
    return (vocabulary.select("word").repartition(spread).mapInArrow(asked, "key long, word string")
            .join(known.hint("shuffle_hash"), "key")  # sizes are guessed from the vocabulary's: never broadcast the many keys
            .where("levenshtein(word, near, 1) = 1").select("word", "near", "near_n"))


def group_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2,
                   symbols: int = SYMBOLS) -> DataFrame:
    """Usual form of each word that stands at least ``min_count`` times in the whole texts of ``docs`` (text).

    Returns word, form, root, n, n_near and form_n.  A word's form is its most frequent near word (ties: the first
    in code-point order) if that is at least ``ratio`` times as frequent, else null; root follows forms to the end
    and is the word itself where it has none.  n_near counts the near words.  Words shorter than
    ``min_length`` characters are left out; null and empty texts have none, and without words there are no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "vocabulary")
    count_words(docs).where((F.col("n") >= min_count) & (F.char_length("word") >= min_length)).write.parquet(path)
    vocabulary = spark.read.schema("word string, n long").parquet(path)
    best = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    path = scratch_path(spark, "word-forms")
    (vocabulary.join(best, "word", "left")
     .select("word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(usual, -F.col("best.less")).alias("form_n")).write.parquet(path))
    forms = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(path)
    roots = _last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow word -> root links to their ends.  Each round doubles the steps taken, and as every link leads to a
    more frequent word, there are few."""
    while True:
        path = scratch_path(links.sparkSession, "word-roots")
        on = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").write.parquet(path)
        written = links.sparkSession.read.schema("word string, root string, further string").parquet(path)
        links = written.select("word", "root")
        if written.where("further is not null").isEmpty():
            return links
