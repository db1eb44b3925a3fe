"""Small numpy and Arrow helpers for the batches that Spark hands to Python tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows with about ``max_bytes`` of text each, so a
    task's memory follows the longest text and not the number of rows.  Yields
    the rows and their texts, nulls as empty strings."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
            yield batch.slice(lo, hi - lo), texts.slice(lo, hi - lo)
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system: workers live on after a task and share the executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library keeps what numpy frees; not every one can return it
    if trim:
        trim(0)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs, one more than there are runs."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def take_runs(values: np.ndarray, starts: np.ndarray, index: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[starts[i]:starts[i + 1]]`` for each i of
    ``index``; returns them with the length of each."""
    lengths = (starts[1:] - starts[:-1])[index]
    ends = np.cumsum(lengths)
    shift = (starts[:-1][index] - ends + lengths).astype(np.int32 if len(values) < 2**31 else np.int64)
    places = np.repeat(shift, lengths)
    places += np.arange(len(places), dtype=places.dtype)
    return values[places], lengths


def run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each run, zero for empty runs."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between ASCII white space: a code for each word, the distinct words
    that the codes number, and where each text's words start."""
    lists = pc.ascii_split_whitespace(texts)
    first = np.asarray(lists.offsets, dtype=np.int64)
    first = first - first[0]
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, "").as_py() if len(coded.dictionary) else -1
    if empty >= 0:
        real = codes != empty
        first = np.concatenate([[0], np.cumsum(real)])[first]
        codes = codes[real]
    return codes, coded.dictionary, first
