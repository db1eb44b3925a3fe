"""Quality rules: how far a document's make-up is from that of its language.

The corpus gives every language two reference distributions: the share of each
character class, and the share of each common word.  A document is compared with
the references by Jensen-Shannon distance (0: alike, 1: nothing in common) and
goes if it is far from every language.  Short documents say too little about
their distribution, so limits apply from a minimum number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import run_sums, split_words, text_slices

SYMBOLS = "[#*$%&|<>]"
MARKS = ".,;:!?\"'()"
#: Character classes by byte: lower case, upper case, digits, punctuation, symbols, others than ASCII.
CLASSES = 6
_CLASS = np.full(256, 4, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[ord(c) for c in MARKS]] = 0, 1, 2, 3
_CLASS[192:], _CLASS[128:192] = 5, CLASSES  # later bytes of a character count as none


@dataclass(frozen=True)
class Limits:
    """``common_share``: least share of a language's words that makes a word common,
    so a language has at most its inverse.  Distances: most that a document may
    have.  ``least_words``: length from which each distance is judged."""

    common_share: float = 0.002
    class_distance: float = 0.3
    class_least_words: int = 50
    word_distance: float = 0.47
    word_least_words: int = 50


def _class_counts(words: pa.Array) -> np.ndarray:
    """How many characters of each class each word has."""
    words = words.cast(pa.binary())
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    return np.bincount(word * (CLASSES + 1) + _CLASS[data], minlength=len(words) * (CLASSES + 1)
                       ).reshape(-1, CLASSES + 1)[:, :CLASSES]


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, MARKS))


def references(docs: DataFrame, common_share: float) -> DataFrame:
    """Reference distributions of every language of ``docs`` (lang, text).

    Returns lang, kind ('class' or 'word'), item and share.  Documents without a
    lang belong to none.  Words below ``common_share`` are counted together under
    a null item.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, max_bytes=8 << 20):
            langs = rows.column(0).dictionary_encode()
            codes, words, first = split_words(texts)
            lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(first)).astype(np.int64)
            classes, plain = _class_counts(words), _plain(words).dictionary_encode()
            word = plain.indices.to_numpy(zero_copy_only=False)[codes]
            for n, name in enumerate(langs.dictionary.to_pylist()):
                here = lang == n
                counts = np.bincount(word[here], minlength=len(plain.dictionary))
                used = np.flatnonzero(counts)
                times = np.bincount(codes[here], minlength=len(words))
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * (len(used) + CLASSES)),
                    pa.array(["word"] * len(used) + ["class"] * CLASSES),
                    pa.concat_arrays([plain.dictionary.take(pa.array(used)), pa.array(map(str, range(CLASSES)))]),
                    pa.array(np.concatenate([counts[used], times @ classes])),
                ], ["lang", "kind", "item", "n"])

    counts = (docs.where("lang is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
              .mapInArrow(count, "lang string, kind string, item string, n long")
              .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total")).where("total > 0")
    share = counts.join(F.broadcast(totals), ["lang", "kind"])  # two rows for each language
    item = F.when((F.col("kind") == "class") | (F.col("n") >= common_share * F.col("total")), F.col("item"))
    return share.groupBy("lang", "kind", item.alias("item")).agg((F.sum("n") / F.first("total")).alias("share"))


def _distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to the nearest reference."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    best = np.ones(len(counts))
    for other in reference:
        middle = (shares + other) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = np.where(shares > 0, shares * np.log2(shares / middle), 0) \
                + np.where(other > 0, other * np.log2(other / middle), 0)
        best = np.minimum(best, np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1)))
    return best


def _repeated_words(codes: np.ndarray, distinct: int, first: np.ndarray) -> np.ndarray:
    """For each word, whether it lies in a three-word window that its text has twice."""
    out = np.zeros(len(codes), bool)
    if len(codes) < 3:
        return out
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:-2] == text[2:])
    codes = codes.astype(np.int64)
    keys = codes[at] * distinct + codes[at + 1]
    if distinct >= 1 << 21:
        keys = np.unique(keys, return_inverse=True)[1]
    keys = keys * distinct + codes[at + 2]
    order = np.argsort(keys, kind="stable")
    same = (np.diff(keys[order]) == 0) & (np.diff(text[at[order]]) == 0)
    hit = at[order[np.union1d(np.flatnonzero(same), np.flatnonzero(same) + 1)]]
    for step in range(3):
        out[hit + step] = True
    return out


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """How many of each text's lines with a word equal an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    first = np.asarray(lines.offsets, np.int64)
    coded = lines.flatten().dictionary_encode()
    wordy = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), np.diff(first))[wordy[codes]]
    codes = codes[wordy[codes]]
    once = np.unique(text * (len(coded.dictionary) + 1) + codes) // (len(coded.dictionary) + 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(once, minlength=len(texts))


MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, class_distance double, word_distance double")


def judge_quality(docs: DataFrame, limits: Limits = Limits(), keep_columns: bool = False) -> DataFrame:
    """Measure every document of ``docs`` (doc_id, text, lang) and say which stay.

    A document fails outright below 50 words, or if over half of its words lie in
    three-word windows that it repeats.  Else it stays unless its distance from
    every language is over a limit.  A null text has no words.  If no document has
    a language, there is nothing to compare with and distances are zero.  An empty
    table gives no rows.

    With ``keep_columns`` the result is the rows of ``docs`` that stay, as they were.
    """
    known: dict[tuple[str, str], dict] = {}
    # at most 1 / common_share words and six classes for each language
    for row in references(docs, limits.common_share).collect():
        known.setdefault((row.kind, row.lang), {})[row["item"]] = row.share
    langs = sorted({lang for _, lang in known})
    common = sorted({w for (kind, _), items in known.items() if kind == "word" for w in items if w is not None})
    words_of = np.array([[known.get(("word", x), {}).get(w, 0.0) for w in common] for x in langs])
    words_of = np.column_stack([words_of, 1 - words_of.sum(axis=1)]) if langs else np.zeros((0, 1))
    classes_of = np.array([[known.get(("class", x), {}).get(str(c), 0.0) for c in range(CLASSES)] for x in langs])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = pa.array(common, pa.string())
        for rows, texts in text_slices(batches):
            codes, words, first = split_words(texts)
            n_words = np.diff(first)
            text = np.repeat(np.arange(len(texts)), n_words)
            classes = _class_counts(words)
            of_class = np.stack([run_sums(classes[codes, c], first) for c in range(CLASSES)], axis=1)
            at = pc.fill_null(pc.index_in(_plain(words), value_set=values), len(common)).to_numpy(zero_copy_only=False)
            of_word = np.bincount(text * (len(common) + 1) + at[codes], minlength=len(texts) * (len(common) + 1))
            repeated = run_sums(_repeated_words(codes, len(words), first), first)
            symbols = pc.count_substring_regex(words, SYMBOLS).to_numpy(zero_copy_only=False)
            failed = (n_words < 50) | (100 * repeated > 50 * n_words)
            none = np.zeros(len(texts))
            far_class = _distances(of_class, classes_of) if langs else none
            far_word = _distances(of_word.reshape(len(texts), -1), words_of) if langs else none
            kept = ~failed & ((far_class <= limits.class_distance) | (n_words < limits.class_least_words)) \
                & ((far_word <= limits.word_distance) | (n_words < limits.word_least_words))
            if keep_columns:
                yield rows.filter(pa.array(kept))
                continue
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, (
                n_words, of_class.sum(axis=1), run_sums(symbols[codes], first), _repeated_lines(texts), repeated,
                failed, kept, far_class, far_word))], [c.split()[0] for c in MEASURES.split(", ")])

    if keep_columns:
        return docs.mapInArrow(measure, docs.schema)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, MEASURES)
