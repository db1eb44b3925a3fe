"""Token ids of whole texts from a ``tokenizers`` file, each distinct word encoded once.

A byte-level BPE splits a text into words before it merges anything, and always
splits before a single space or line break that stands between other characters.
So a text's ids are the ids of its words in order.  Texts with two white-space
characters in a row, where that need not hold, are encoded as they are.
"""

from __future__ import annotations

import functools
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from .arrays import starts_of, take_runs

#: Words whose ids a worker keeps between batches; beyond it, it starts afresh.
KEPT_WORDS = 1_200_000
#: Text to encode at a time: the more, the fewer words are looked up twice, and the more memory a task takes.
ENCODED_BYTES = 3 << 20
WHITE = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"
#: Words after a space that are encoded as one text: that spares most of the cost of a call for each.
JOINED_WORDS = 32
#: Punctuation that the splitter cuts from the end of a word.
MARKS = ",.;:!?"


class TextEncoder:
    """Encodes Arrow string arrays; results equal the tokenizer's own."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = self.tokenizer.get_vocab_size()
        # byte-level vocabularies write a space as this letter
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(self.vocabulary)])
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int32)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    def _encode_spaced(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For words that hold one space, their first character: an id that starts with a space starts a word."""
        groups = pa.array(np.append(np.arange(0, len(words), JOINED_WORDS), len(words)), pa.int32())
        ids, _ = self._encode_each(pc.binary_join(pa.ListArray.from_arrays(groups, words), "").to_pylist())
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) != len(words):  # not a byte-level vocabulary
            return self._encode_each(words.to_pylist())
        return ids, np.diff(starts, append=len(ids))

    def _lookup(self, words: pa.Array) -> np.ndarray:
        """Number of each word among the kept ones, encoding those not met before."""
        if len(self.words) > KEPT_WORDS:
            self._forget()
        at = pc.index_in(words, value_set=self.words).to_numpy(zero_copy_only=False)
        missing = np.isnan(at) if at.dtype.kind == "f" else np.zeros(len(at), bool)
        if missing.any():
            # white space at the end of a word would meet the next one's space
            spaced = pc.and_not(pc.starts_with(words, " "), pc.match_substring_regex(words, WHITE + "$"))
            spaced = spaced.to_numpy(zero_copy_only=False)
            for some, encode in ((missing & spaced, self._encode_spaced),
                                 (missing & ~spaced, lambda rest: self._encode_each(rest.to_pylist()))):
                if some.any():
                    new = words.filter(pa.array(some)).dictionary_encode()
                    at[some] = new.indices.to_numpy(zero_copy_only=False) + len(self.words)
                    ids, lengths = encode(new.dictionary)
                    self.ids = np.concatenate([self.ids, ids])
                    self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int32)])
                    self.words = pa.concat_arrays([self.words, new.dictionary])
        return at.astype(np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For texts without neighbouring white space."""
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
        first = np.asarray(lists.offsets, dtype=np.int64)
        first = first - first[0]
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        line_break = pc.index(coded.dictionary, "\n").as_py()
        spaced = np.ones(len(codes), bool)
        spaced[first[:-1]] = False
        if line_break >= 0:
            breaks = np.flatnonzero(codes == line_break)
            spaced[breaks] = False
            spaced[breaks + 1] = False  # the text after a break, at least an empty one
        codes += codes + spaced  # twice the word's number, odd after a space
        used = np.flatnonzero(np.bincount(codes, minlength=2 * len(coded.dictionary)))
        number = np.zeros(2 * len(coded.dictionary), np.int32)
        number[used] = np.arange(len(used), dtype=np.int32)
        words = coded.dictionary.take(pa.array(used >> 1))
        words = pc.if_else(pa.array((used & 1).astype(bool)),
                           pc.binary_join_element_wise(" ", words, ""), words)
        body = pc.utf8_rtrim(words, MARKS)
        cut = pc.and_(pc.not_equal(pc.binary_length(body), pc.binary_length(words)),
                      pc.utf8_is_alnum(pc.utf8_slice_codeunits(body, -1)))
        tail = pc.struct_field(pc.extract_regex(words.filter(cut), f"(?P<tail>[{MARKS}]+)$"), [0])
        both = self._lookup(pa.concat_arrays([pc.if_else(cut, body, words), tail, pa.array([""])]))
        pair = np.full((len(used), 2), both[-1])
        pair[:, 0] = both[:len(used)]
        pair[cut.to_numpy(zero_copy_only=False), 1] = both[len(used):-1]
        ids, lengths = take_runs(self.ids, self.starts, pair.ravel())
        starts = starts_of(lengths[0::2] + lengths[1::2])
        ids, lengths = take_runs(ids, starts, number[codes])
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[first])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        texts = texts.cast(pa.string())
        plain = pc.invert(pc.match_substring_regex(texts, WHITE + "{2}"))
        where = plain.to_numpy(zero_copy_only=False)
        if where.all():
            return self._encode_words(texts) if len(texts) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        rest, rest_lengths = self._encode_each(texts.filter(pc.invert(plain)).to_pylist())
        if not where.any():
            return rest, rest_lengths
        ids, some = self._encode_words(texts.filter(plain))
        lengths = np.concatenate([some, rest_lengths])
        order = np.argsort(np.concatenate([np.flatnonzero(where), np.flatnonzero(~where)]))
        return take_runs(np.concatenate([ids, rest]), starts_of(lengths), order)


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process, kept between tasks."""
    return TextEncoder(path)
