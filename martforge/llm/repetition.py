"""Quality rules that measure how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martforge.llm.text import mix, split_words, text_slices, windows

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEAT_PERCENT = 50

#: Words per n-gram whose repeats are measured.
LENGTHS = (5, 6, 7, 8, 9, 10)
#: Largest share of a text's word characters inside n-grams, or inside lines, that occurred before. One repeated
#: line in a text of fifty words stays below it.
MOST_COVERED = 0.25

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, line_coverage double, ngram_coverage array<double>"
)


def _repeats(hashes: np.ndarray, with_first: bool) -> np.ndarray:
    """Which hashes occur more than once; without the first of each unless ``with_first``."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    found = np.zeros(len(hashes), bool)
    if len(twice):
        twice = twice[np.r_[True, twice[1:] != twice[:-1]]]
        at = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
        found = twice[at] == hashes
        if not with_first:
            places = np.flatnonzero(found)
            found[places[np.unique(at[places], return_index=True)[1]]] = False
    return found


def _covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in one of the n-word windows at ``starts``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + n, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The figures of ``COLUMNS`` for each text, as numpy arrays."""
    texts, n_texts = pc.fill_null(texts, ""), len(texts)
    words, rows = split_words(texts)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    chars = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False)[codes].astype(np.int64)
    per_text = lambda weights, at=rows: np.bincount(at, weights, n_texts)
    n_words, word_chars = per_text(None), per_text(chars)
    share = lambda part: part / np.maximum(word_chars, 1)
    # The row is part of each hash, so that equal windows of two texts stay apart.
    values, salt = mix(codes), mix(rows + 1)

    hashes, starts = windows(values, rows, 3)
    repeated = _covered(starts[_repeats(hashes ^ salt[starts], True)], 3, len(codes))
    coverage = []
    for n in LENGTHS:
        hashes, starts = windows(values, rows, n)
        later = starts[_repeats(hashes ^ salt[starts], False)]
        coverage.append(share(per_text(chars * _covered(later, n, len(codes)))))

    parts = pc.split_pattern(texts, "\n")
    lines, line_rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    lines, line_rows = lines.filter(real), line_rows.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
    coded_lines = lines.dictionary_encode()
    keys = line_rows * (len(coded_lines.dictionary) + 1) + coded_lines.indices.to_numpy(zero_copy_only=False)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    solid = pc.utf8_length(pc.replace_substring_regex(lines.filter(pa.array(again)), r"[\x20\x09-\x0D]+", ""))
    line_chars = per_text(solid.to_numpy(zero_copy_only=False), line_rows[again])

    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + n_texts + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    table = np.zeros(256, bool)
    table[list(SYMBOLS)] = True
    symbols = np.r_[0, np.cumsum(table[data])]
    n_symbols = np.diff(symbols[offsets - offsets[0]])

    n_repeat = per_text(repeated.astype(float))
    failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEAT_PERCENT * n_words)
    fine = np.maximum.reduce([share(line_chars), *coverage]) <= MOST_COVERED
    return {
        "n_words": n_words.astype(np.int64),
        "word_chars": word_chars.astype(np.int64),
        "n_symbols": n_symbols.astype(np.int64),
        "n_dup_lines": per_text(None, line_rows[again]).astype(np.int64),
        "n_repeat_words": n_repeat.astype(np.int64),
        "base_failed": failed,
        "kept": ~failed & fine,
        "line_coverage": share(line_chars),
        "ngram_coverage": np.stack(coverage, axis=1),
    }


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = measure(batch.column("text"))
        found["ngram_coverage"] = pa.FixedSizeListArray.from_arrays(found["ngram_coverage"].ravel(), len(LENGTHS)).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])


def repetition_report(docs: DataFrame) -> DataFrame:
    """Repetition figures and a verdict for every row of ``docs`` (``doc_id`` and ``text``; other columns are ignored).

    ``ngram_coverage`` is, for n-grams of five to ten words, the share of the
    text's word characters inside n-grams that occurred before in the text;
    ``line_coverage`` is the same for whole lines. ``kept`` is false for texts
    under fifty words, texts more than half made of repeated three-word
    windows, and texts of which over a quarter repeats by one of the coverages.

    A null or empty text has no words and is not kept. Repeated rows are
    measured each; a null ``doc_id`` is returned as it is.
    """
    return docs.select("doc_id", "text").mapInArrow(_measured, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {COLUMNS}")


def keep_varied(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that :func:`repetition_report` rejects; rows keep all their columns."""
    columns = docs.columns

    def varied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(measure(batch.column("text"))["kept"]))

    return docs.select(*columns).mapInArrow(varied, docs.schema)
