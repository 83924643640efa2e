"""Finding benchmark items in training documents: shared n-gram seeds, then local alignment."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.row_keys import with_row_keys
from martforge.llm.text import mix, split_words, text_slices, word_hashes
from martforge.sources.workspace import reliable_checkpoint

#: Places of the words in a seed: four in a row, or two on either side of a word that may differ. The second finds copies
#: in which every third word is changed.
SEEDS = (0, 1, 2, 3), (0, 1, 3, 4)
#: The least alignment score of a copy as a share of the item's score against itself.
LEAST_SCORE = 0.5
#: Points for an equal word, a differing word and a left-out or added word.
EQUAL, DIFFERENT, GAP = 2, -1, -1

#: Bits of the table that tells which words could start a seed. It has this size for any benchmark.
FILTER_BITS = 22
#: Bits that tell roughly which words a text has.
WORD_BITS = 512
#: Word cells that one round of alignments holds in memory.
CELLS = 1 << 20


def _plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words by letters and digits alone, and their rows. Words without any are left out."""
    words, rows = split_words(texts)
    hashes = word_hashes(words, plain=True)
    return hashes[hashes != 0], rows[hashes != 0]


def _seeds(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of all texts, and the position of each one's first word."""
    found = []
    for kind, places in enumerate(SEEDS):
        count = max(len(words) - places[-1], 0)
        seeds = np.full(count, kind, np.uint64)
        for place in places:
            seeds = mix(seeds) ^ words[place : place + count]
        starts = np.flatnonzero(rows[:count] == rows[places[-1] :][:count])
        found.append((seeds[starts], starts))
    return tuple(map(np.concatenate, zip(*found)))


def word_marks(words: np.ndarray) -> np.ndarray:
    """``WORD_BITS`` bits, of which each word sets one, in 64-bit numbers."""
    marks = np.zeros(WORD_BITS, bool)
    marks[words % np.uint64(WORD_BITS)] = True
    return np.packbits(marks).view(np.int64)


def _slot(seeds: np.ndarray) -> np.ndarray:
    return (mix(seeds) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id``, its ``words`` as 32-bit hashes, their ``marks`` and its ``seeds``."""

    def seeded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, rows = _plain_words(batch.column("text"))
            seeds, starts = _seeds(hashes, rows)
            part = lambda values, at: [values[at == i] for i in range(batch.num_rows)]
            columns = [
                batch.column("item_id"),
                pa.array(part(hashes.astype(np.uint32).view(np.int32), rows), pa.list_(pa.int32())),
                pa.array([word_marks(words) for words in part(hashes, rows)], pa.list_(pa.int64())),
                pa.array(part(seeds.view(np.int64), rows[starts]), pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "marks", "seeds"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(seeded, f"item_id {kind}, words array<int>, marks array<bigint>, seeds array<bigint>")


def training_passages(docs: DataFrame, possible: np.ndarray, span: int) -> DataFrame:
    """Overlapping passages of ``docs`` that may hold a seed: every run of ``span`` words lies in one of them.

    ``possible`` marks the filter slots of all seeds.
    """
    marked = docs.sparkSession.sparkContext.broadcast(np.packbits(possible))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(marked.value).view(bool)
        for batch in text_slices(batches):
            hashes, rows = _plain_words(batch.column("text"))
            seeds, starts = _seeds(hashes, rows)
            found = np.flatnonzero(table[_slot(seeds)])
            if not len(found):
                continue
            ids, short = batch.column("doc_id"), hashes.astype(np.uint32).view(np.int32)
            first = np.searchsorted(rows, np.arange(batch.num_rows))
            last = np.searchsorted(rows, np.arange(batch.num_rows), side="right")
            row = rows[starts[found]]
            step = (starts[found] - first[row]) // span
            # A seed lies in the passage that starts at its own step and in the one before.
            places = np.concatenate([np.stack([row, step], 1), np.stack([row, np.maximum(step - 1, 0)], 1)])
            held = np.concatenate([found, found])
            order = np.lexsort((places[:, 1], places[:, 0]))
            places, held = places[order], held[order]
            edges = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]).any(axis=1), True])
            out = []
            for a, b in zip(edges[:-1], edges[1:]):
                r, start = places[a, 0], first[places[a, 0]] + places[a, 1] * span
                words = slice(start, min(start + 2 * span, last[r]))
                out.append((ids[int(r)].as_py(), int(places[a, 1] * span), short[words], word_marks(hashes[words]), np.unique(seeds[held[a:b]]).view(np.int64)))
            columns = zip(*out)
            kinds = [ids.type, pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = ["doc_id", "start", "passage", "passage_marks", "seeds"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start bigint, passage array<int>, passage_marks array<bigint>, seeds array<bigint>")


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of each item in its passage, and the passage word where the best alignment ends."""
    n, height, width = len(items), max(map(len, items)), max(map(len, passages))
    left, right = np.zeros((n, height), np.int64), np.zeros((n, width), np.int64)
    left -= 1 << 40
    right -= 1 << 41
    for i, (item, passage) in enumerate(zip(items, passages)):
        left[i, : len(item)], right[i, : len(passage)] = item, passage
    slope = GAP * np.arange(width, dtype=np.int32)
    above = np.zeros((n, width + 1), np.int32)
    best, ends = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for j in range(height):
        moved = above[:, :-1] + np.where(right == left[:, j : j + 1], EQUAL, DIFFERENT).astype(np.int32)
        row = np.maximum(np.maximum(moved, above[:, 1:] + GAP), 0)
        row = np.maximum.accumulate(row - slope, axis=1) + slope
        top = row.argmax(axis=1)
        value = row[np.arange(n), top]
        ends = np.where(value > best, top, ends)
        best = np.maximum(best, value)
        above[:, 1:] = row
    return best, ends


def _aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = lambda name: [np.array(x, np.int64) for x in batch.column(name).to_pylist()]
        items, passages = lists("words"), lists("passage")
        scores, ends = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        order, at = sorted(range(batch.num_rows), key=lambda i: len(passages[i])), 0
        while at < len(order):
            some = order[at : at + max(1, CELLS // max(len(passages[order[-1]]), 1))]
            found, end = align([items[i] for i in some], [passages[i] for i in some])
            scores[some] = found / [EQUAL * len(items[i]) for i in some]
            ends[some] = end
            at += len(some)
        start = batch.column("start").to_numpy()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(scores), pa.array(start + ends)], ["doc_id", "item_id", "score", "end_word"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` for every benchmark item that a document holds a copy of.

    Seeds are four words, in a row or around one that may differ, compared by
    letters and digits alone. Passages and items that share one are weighed by
    small marks of their words: a passage that lacks too many of the item's
    words can't reach the score, so everyday phrases lead to few alignments.
    A seed's count doesn't rule it out, as copies of an item make its own
    seeds common. Smith-Waterman alignment scores each pair left: 1 is a whole
    copy, and edits and missing words lower it.
    ``end_word`` counts the words of the document before the alignment's last.

    Null and empty texts match nothing, nor do items of fewer than four words.
    Documents that share a ``doc_id`` are taken as one, and repeated items
    give one row for each ``item_id``. Without documents or items there are no
    rows.
    """
    items = reliable_checkpoint(benchmark_seeds(benchmark))
    seeds = items.select("item_id", F.explode("seeds").alias("seed")).distinct()

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_slot(batch.column("seed").to_numpy().view(np.uint64)))], ["slot"])

    possible = np.zeros(1 << FILTER_BITS, bool)
    possible[seeds.select("seed").mapInArrow(slots, "slot long").distinct().toArrow().column(0).to_numpy()] = True
    longest = items.agg(F.max(F.size("words"))).first()[0] or 1
    passages = reliable_checkpoint(training_passages(docs, possible, 2 * longest))
    proposed = passages.select("doc_id", "start", "passage_marks", F.explode("seeds").alias("seed")).join(seeds, "seed").drop("seed").distinct()
    once = items.dropDuplicates(["item_id"])
    missing = F.zip_with("marks", "passage_marks", lambda item, passage: F.bit_count(item.bitwiseAND(F.bitwise_not(passage))))
    # An item's word that has no equal costs its two points and at least one more.
    most_missing = (EQUAL - EQUAL * least_score) / (EQUAL - max(DIFFERENT, GAP)) * F.size("words")
    able = proposed.join(once, "item_id").where(F.aggregate(missing, F.lit(0), lambda a, b: a + b) <= most_missing)
    aligned = able.select("doc_id", "item_id", "start", "words").join(passages.select("doc_id", "start", "passage"), ["doc_id", "start"])
    aligned = aligned.select("doc_id", "item_id", "start", "passage", "words")
    doc, item = (frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id")))
    scores = aligned.mapInArrow(_aligned, f"doc_id {doc}, item_id {item}, score double, end_word bigint")
    best = scores.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", "best.end_word").where(F.col("score") >= least_score)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the rows that hold a copy of a benchmark item, also if their id is null or repeated."""
    keyed, key = with_row_keys(docs)
    found = find_contamination(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark, least_score)
    found = reliable_checkpoint(found.select(F.col("doc_id").alias(key)).distinct())
    return keyed.join(found, key, "left_anti").select(*docs.columns)
