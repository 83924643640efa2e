"""Texts as words, for operators that work on Arrow batches with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Every row of ``batches``, in slices of at most ``most`` bytes of text or of a single row.

    Working memory then follows the slice, not the batch; a longer text makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and the row each comes from. Null texts have none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), rows.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each integer (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def term_hashes(terms: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process: mixed letters and places, summed and mixed."""
    if not len(terms):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(terms.buffers()[1], np.int32)[terms.offset : terms.offset + len(terms) + 1].astype(np.int64)
    data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    with np.errstate(over="ignore"):
        sums = np.r_[np.uint64(0), np.cumsum(mix(data + (place << 8)), dtype=np.uint64)]
        return mix((sums[starts + lengths] - sums[starts]) ^ lengths.astype(np.uint64))


def word_hashes(words: pa.Array, plain: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case. Each distinct word is hashed once.

    With ``plain``, words are compared by their letters and digits alone, and a word without any hashes to 0.
    """
    coded = words.dictionary_encode()
    terms = pc.ascii_lower(coded.dictionary)
    if plain:
        terms = pc.replace_substring_regex(pc.utf8_lower(terms), r"[^\p{L}\p{N}]+", "")
    hashes = term_hashes(terms)
    if plain:
        hashes[pc.equal(pc.binary_length(terms), 0).to_numpy(zero_copy_only=False)] = 0
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def windows(values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every ``n`` consecutive values within a row, and the position where each window starts."""
    count = len(values) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        rolled = np.zeros(count, np.uint64)
        for i in range(n):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + values[i : i + count]
    starts = np.flatnonzero(rows[:count] == rows[n - 1 :])
    return rolled[starts], starts
