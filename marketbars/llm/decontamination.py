"""Find benchmark items in training documents by BM25 with block-max pruning.

The index lists, for each term, the benchmark's items that hold it; every passage of
every document is a query.  An item's weights are scaled so that its own text scores 1,
which makes one threshold fit short and long items.  Items stand in blocks, and a term's
list also says the best weight that it has in each block.  Terms whose best weights
together stay far below the threshold, mostly those with the longest lists, are skipped
and only counted at their best.  The others' block weights then bound what a block can
score, and only blocks that may reach the threshold are scored.  What does is verified:
both the item's question and its answer must stand in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import split_words, take_runs, text_slices
from .vectors import parts_for

BLOCK_ITEMS = 4
#: Items in one broadcast index, which bounds its size; a larger benchmark takes further passes over the
#: documents, with the same results.
INDEX_ITEMS = 1 << 15
PASSAGE_BYTES = 1 << 20
#: List entries added up at a time.
ENTRIES = 1 << 22
#: Share of the threshold that skipped terms may add at most.
SKIPPED = 0.1


@dataclass(frozen=True)
class Match:
    """``threshold``: least score, as a share of the item's score for itself.
    ``overlap``: least share of the question's, and of the answer's, word triples
    that a passage must hold; a part with one word changed, added or left out counts by
    its unchanged words, as a short one has no triple left.  ``k1`` and ``b``: the constants of BM25."""

    threshold: float = 0.5
    overlap: float = 0.6
    k1: float = 1.2
    b: float = 0.75


def _terms(text: str) -> list[str]:
    return [w.strip(punctuation).lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]


def _triples(terms: list[int]) -> set:
    """Runs of three words, or the whole of a shorter text."""
    return {tuple(terms[i:i + 3]) for i in range(max(1, len(terms) - 2))}


def _edits(part: list[int], here: list[int]) -> int:
    """Fewest words to change, add or leave out for ``part`` to stand in ``here``."""
    last = list(range(len(part) + 1))
    best = last[-1]
    for word in here:
        row = [0]
        for i, own in enumerate(part):
            row.append(min(last[i] + (own != word), last[i + 1] + 1, row[i] + 1))
        best, last = min(best, row[-1]), row
    return best


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence is both."""
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


@dataclass(frozen=True)
class Statistics:
    """Of all items: their number, mean and greatest length in words, and for each term how many hold it."""

    items: int
    mean_length: float
    longest: int
    holders: dict[str, int]


class Index:
    """Inverted index of some items with block-max weights; immutable once built."""

    def __init__(self, items: list[tuple[int, str]], match: Match, known: Statistics):
        self.match, self.item_ids = match, [i for i, _ in items]
        texts = [_terms(t) for _, t in items]
        self.number = {w: n for n, w in enumerate(sorted({w for t in texts for w in t}))}
        self.words = pa.array(list(self.number), pa.string())
        self.blocks = -(-len(items) // BLOCK_ITEMS)
        lengths = np.array([len(t) for t in texts])
        entries, counts = np.unique(np.concatenate([np.array([self.number[w] for w in t], np.int64) * len(items) + i
                                                    for i, t in enumerate(texts)]), return_counts=True)
        term, self.item = np.divmod(entries, len(items))
        holders = np.array([known.holders[w] for w in self.number])
        rarity = np.log1p((known.items - holders + 0.5) / (holders + 0.5))
        norm = match.k1 * (1 - match.b + match.b * lengths / known.mean_length)
        weights = rarity[term] * counts * (match.k1 + 1) / (counts + norm[self.item])
        self.weight = weights / np.bincount(self.item, weights)[self.item]
        # where each term's items of each block begin, and the best weight among them
        self.cells, self.begin = np.unique(term * self.blocks + self.item // BLOCK_ITEMS, return_index=True)
        self.best = np.maximum.reduceat(self.weight, self.begin)
        self.begin = np.append(self.begin, len(self.item))
        self.lists = np.searchsorted(self.cells, np.arange(len(self.number) + 1) * self.blocks)
        self.most = np.maximum.reduceat(self.best, self.lists[:-1])
        parts = [[[self.number[w] for w in _terms(p)] for p in question_and_answer(t)] for _, t in items]
        self.parts = [[(p, _triples(p)) for p in pair] for pair in parts]
        self.stride = max(known.longest, 16)

    def _overlap(self, part: list[int], triples: set, here: list[int], shared: set) -> float:
        found = sum(t in shared if len(t) == 3 else shared.issuperset(t) for t in triples)
        share = found / len(triples)
        # one edit breaks at most three triples
        if share < self.match.overlap and len(part) > 2 and len(triples) - found <= 3 and _edits(part, here) <= 1:
            share = max(share, 1 - 1 / len(part))
        return share

    def _promising(self, term: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, block) pairs whose bound reaches the threshold, for passages with the terms
        ``term[starts[i]:ends[i]]``."""
        passage = np.repeat(np.arange(len(starts)), ends - starts)
        most = self.most[term]
        enough = np.bincount(passage, most) >= self.match.threshold - 1e-9
        length = (self.lists[1:] - self.lists[:-1])[term]
        order = np.lexsort((most / length, passage))  # least weight for the length of its list comes first
        total = np.cumsum(most[order])
        used = np.empty(len(term), bool)
        used[order] = total - np.concatenate([[0], total])[starts][passage] > SKIPPED * self.match.threshold
        rest = np.bincount(passage, np.where(used, 0, most), len(starts))
        used &= enough[passage]
        work = np.cumsum(np.bincount(passage, np.where(used, length, 0), len(starts)) + self.blocks)
        cuts = [0, *(np.flatnonzero(np.diff(work // ENTRIES)) + 1).tolist(), len(starts)]
        for a, b in zip(cuts, cuts[1:]):
            some = np.flatnonzero(used[starts[a]:ends[b - 1]]) + starts[a] if b > a else used[:0]
            if len(some):
                best, times = take_runs(self.best, self.lists, term[some])
                cells, _ = take_runs(self.cells, self.lists, term[some])
                cell = cells - np.repeat((term[some] - (passage[some] - a)) * self.blocks, times)
                bounds = np.bincount(cell, best, (b - a) * self.blocks).reshape(b - a, self.blocks) + rest[a:b, None]
                for row, block in zip(*np.nonzero(bounds >= self.match.threshold - 1e-9)):
                    if enough[a + row]:
                        yield a + row, int(block)

    def _block_scores(self, terms: np.ndarray, block: int) -> np.ndarray:
        """Scores of a block's items for a passage with these terms."""
        wanted = terms * self.blocks + block
        at = np.minimum(np.searchsorted(self.cells, wanted), len(self.cells) - 1)
        at = at[self.cells[at] == wanted]
        weight, _ = take_runs(self.weight, self.begin, at)
        item, _ = take_runs(self.item, self.begin, at)
        return np.bincount(item - block * BLOCK_ITEMS, weight, BLOCK_ITEMS)

    def search(self, codes: np.ndarray, words: pa.Array, first: np.ndarray) -> list[tuple]:
        """(text, item, score, question overlap, answer overlap, first word of the
        passage) for each item found, the best passage of each text.

        Passages are twice as long as the longest item and start at half of that,
        so one of them holds the whole of any item."""
        plain = pc.utf8_lower(pc.utf8_trim(words, punctuation))
        known = pc.fill_null(pc.index_in(plain, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        terms = known[codes].astype(np.int64)
        n_words = np.diff(first)
        passages = np.maximum(-(-n_words // self.stride), 1)
        before = np.cumsum(passages) - passages
        at = np.flatnonzero(terms >= 0)
        text = np.repeat(np.arange(len(n_words)), n_words)[at]
        step = (at - first[text]) // self.stride
        passage = before[text] + step
        earlier = step > 0
        keys = np.unique(np.concatenate([passage * len(self.words) + terms[at],
                                         (passage[earlier] - 1) * len(self.words) + terms[at[earlier]]]))
        if not len(keys):
            return []
        passage, term = np.divmod(keys, len(self.words))
        starts = np.concatenate([[0], np.flatnonzero(np.diff(passage)) + 1])
        ends = np.append(starts[1:], len(passage))
        found: dict[tuple[int, int], tuple] = {}
        for row, block in self._promising(term, starts, ends):
            scores = self._block_scores(term[starts[row]:ends[row]], block)
            for i in np.flatnonzero(scores >= self.match.threshold):
                item, score = int(block * BLOCK_ITEMS + i), float(scores[i])
                which = int(passage[starts[row]])
                doc = int(np.searchsorted(before, which, side="right")) - 1
                begin = int((which - before[doc]) * self.stride)
                here = terms[first[doc] + begin:min(first[doc] + begin + 2 * self.stride, first[doc + 1])].tolist()
                shared = {*here, *(_triples(here) if len(here) > 2 else ())}
                overlaps = [self._overlap(*part, here, shared) for part in self.parts[item]]
                if min(overlaps) >= self.match.overlap and (score,) > found.get((doc, item), (0,))[:1]:
                    found[doc, item] = (score, *overlaps, begin)
        return [(*k, *v) for k, v in sorted(found.items())]


FOUND = ("doc_id long, item_id long, score double, question_overlap double, answer_overlap double, "
         "passage_start long")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's different terms, and its length in a row without a term."""
    for batch in batches:
        terms = [_terms(t) for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
        rows = [(w, 1) for t in terms for w in set(t)] + [(None, len(t)) for t in terms]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
                                         ["term", "n"])


def _indexes(benchmark: DataFrame, match: Match) -> Iterator[Index]:
    """Indexes of all items with a word, about ``INDEX_ITEMS`` in each.  Rarity and length are taken over all
    items, so scores do not depend on how they are divided."""
    items = (benchmark.where(r"text rlike '[^\\x20\\x09-\\x0D]'")
             .select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct())
    counts = items.mapInArrow(_item_terms, "term string, n long").groupBy("term").agg(F.count("*").alias("items"), F.sum("n").alias("n"),
                                                                                         F.max("n").alias("longest"))
    whole = counts.where("term is null").first()
    groups = parts_for(whole["items"], INDEX_ITEMS) if whole else 0
    for group in range(groups):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)  # a hash spreads the items
        own = some.mapInArrow(_item_terms, "term string, n long").select("term").distinct()
        holders = {r.term: r["items"] for r in counts.join(own, "term", "left_semi").collect()}
        rows = sorted(((r.item_id, r.text) for r in some.collect()), key=str)
        if rows:
            yield Index(rows, match, Statistics(whole["items"], whole["n"] / whole["items"], whole["longest"], holders))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold items of ``benchmark`` (item_id, text).

    One row for each document and item found, with the best passage's score, the
    overlaps, and the passage's first word.  Null or empty texts match nothing,
    repeated rows are searched like others, and an empty table on either side gives
    no rows.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], FOUND)
    for index in _indexes(benchmark, match):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for rows, texts in text_slices(batches, max_bytes=PASSAGE_BYTES):
                found = index.search(*split_words(texts))
                if found:
                    text, item, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(text)), pa.array([index.item_ids[i] for i in item], pa.int64()),
                         *map(pa.array, rest)], [c.split()[0] for c in FOUND.split(", ")])

        out = out.unionByName(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                              .mapInArrow(search, FOUND))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    for index in _indexes(benchmark, match):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_slices(batches, max_bytes=PASSAGE_BYTES):
                keep = np.ones(len(texts), bool)
                keep[[f[0] for f in shared.value.search(*split_words(texts))]] = False
                yield rows.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
