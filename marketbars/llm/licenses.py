"""Find short license notices in texts, also when slightly misspelt.

Texts are compared as lower-case words, so case, line breaks and punctuation do not
count.  A notice of n letters may differ by n // 10 edits.  Split into one piece more
than that, it must hold one piece unchanged: those pieces are searched exactly, and
``regex`` verifies the edits around each of them.  Short words such as "mit", "nc" or
"3" tell licenses apart and must stand as they are; "the" and "of" may be misspelt.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import text_slices

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a notice, and the license that it names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu affero general public license": "agpl",
    "eclipse public license version 2": "epl-2",
    "boost software license version 1": "bsl-1",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "dedicated to the public domain": "public-domain",
}
#: Short words that tell no licenses apart.
COMMON = {"the", "of", "to", "in", "is", "and", "use"}


class Notice:
    def __init__(self, phrase: str, label: str):
        self.phrase, self.label, self.edits = phrase, label, len(phrase) // 10
        cuts = np.linspace(0, len(phrase), self.edits + 2).astype(int).tolist()
        self.seeds = [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.fixed = {w for w in phrase.split() if len(w) <= 3} - COMMON
        self.pattern = regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(phrase)}){{e<={self.edits}}}(?![^ ])")

    def places(self, text: str) -> list[int]:
        """Where the phrase's words stand unchanged in ``text``, overlaps included."""
        padded, wanted = f" {text} ", f" {self.phrase} "
        found, at = [], padded.find(wanted)
        while at >= 0:
            found.append(at)
            at = padded.find(wanted, at + 1)
        return found

    def near(self, text: str) -> set[tuple[int, int, int]]:
        """Start, end and number of edits of the phrase's likes in ``text``."""
        found, reach = set(), len(self.phrase) + self.edits
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                lo = max(0, at - offset - self.edits)
                lo = text.rfind(" ", 0, lo) + 1  # whole words only
                hit = self.pattern.search(text, lo, min(len(text), at - offset + reach + self.edits + 1))
                if hit and self.fixed <= set(hit[0].split()):
                    found.add((*hit.span(), sum(hit.fuzzy_counts)))
                at = text.find(seed, at + 1)
        return found


def word_numbers(text: str, places: set[int]) -> dict[int, int]:
    """Number of the word at each of ``places``, counted in one pass over the text."""
    numbers, words, before = {}, 0, 0
    for at in sorted(places):
        words, before = words + text.count(" ", before, at), at
        numbers[at] = words
    return numbers


SCANNED = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
           "labels string, score double, notices array<struct<label:string,first_word:long,n_words:long,edits:int>>")
_NOTICES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32())]))


def scan_licenses(docs: DataFrame, exact: Mapping[str, str], notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan the whole texts of ``docs`` (doc_id, text); one row for each row.

    ``exact``: phrases that count where their words stand unchanged; their places give
    n_base, first_word, last_word and base_labels.  ``notices``: phrases searched with
    errors, which add to ``labels`` and are listed with their spans in words.  ``score``
    is the share of letters of the best notice that is unchanged, 0 without any.  A
    null or empty text has no words and no labels.
    """
    seeds = {s for phrase, label in notices.items() for _, s in Notice(phrase, label).seeds} | set(exact)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, fuzzy = [Notice(*x) for x in exact.items()], [Notice(*x) for x in notices.items()]
        wanted = "|".join(map(re.escape, sorted(seeds)))
        for rows, texts in text_slices(batches):
            words = pc.utf8_trim(pc.replace_substring_regex(pc.ascii_lower(texts), BETWEEN_WORDS, " "), " ")
            n_words = pc.add(pc.count_substring(words, " "), pc.cast(pc.not_equal(words, ""), pa.int32()))
            maybe = pc.match_substring_regex(words, wanted).to_numpy(zero_copy_only=False)
            out = [(0, None, None, "", "", 0.0, [])] * len(texts)
            for i in np.flatnonzero(maybe).tolist():
                text = words[i].as_py()
                exact_at = [(p, n.label) for n in plain for p in n.places(text)]
                near_at = [(n, *hit) for n in fuzzy for hit in n.near(text)]
                word = word_numbers(text, {p for p, _ in exact_at} | {p for _, a, b, _ in near_at for p in (a, b)})
                places = [(word[p], label) for p, label in exact_at]
                spans = {(word[a], word[b] - word[a] + 1, edits, n.label, 1 - edits / len(n.phrase)) for n, a, b, edits in near_at}
                base = {label for _, label in places}
                labels = base | {s[3] for s in spans}
                at = [p for p, _ in places]
                out[i] = (len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                          ",".join(sorted(labels)), 1.0 if at else max((s[4] for s in spans), default=0.0),
                          [{"label": s[3], "first_word": s[0], "n_words": s[1], "edits": s[2]} for s in sorted(spans)])
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), _NOTICES]
            yield pa.RecordBatch.from_arrays([rows.column(0), n_words.cast(pa.int64()),
                                              *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                                             [*(c.split()[0] for c in SCANNED.split(", ")[:8]), "notices"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SCANNED)
