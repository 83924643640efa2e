"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions. Every decision, under every context of
the last 0 to 5 bytes, has a Krichevsky-Trofimov estimate from the counts of
the whole training corpus. Context-tree weighting mixes the estimates of all
depths by how well each describes the corpus.

The tree is never in one place. It is dealt out by the last two bytes of the
context, and texts travel as chunks that ask for what they need: first every
chunk sends its distinct byte runs with their counts, then each part of the
tree answers with their probabilities. Word counts take the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.text import mix, text_slices
from martforge.sources.workspace import checkpoint_root

DEPTH = 5
#: Text bytes of one chunk. Longer texts make a chunk of their own.
CHUNK_BYTES = 6 << 20
#: Bytes whose runs are worked on at once.
SLICE_BYTES = 1 << 20
#: Parts that the context tree, and the word counts, are dealt into.
TREE_PARTS, WORD_PARTS = 256, 64
#: Chunks, and requests for keys, in one row group of the files between the steps.
GROUP_CHUNKS, GROUP_REQUESTS = 2, 1 << 10

U = np.uint64
END = b"\n"
_END_KEY = U(1)
_BYTE_VALUES = mix(np.arange(1000, 1256))
_BASE = U(0x9E3779B97F4A7C15)


def normal_text(text: str | None) -> bytes:
    """The words of a text with A-Z in lower case, one space between them."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def byte_runs(data: np.ndarray) -> np.ndarray:
    """For every byte from the sixth: the five before it, latest first, then the byte itself, as one number."""
    count = len(data) - DEPTH
    runs = np.zeros(max(count, 0), U)
    for back in [*range(1, DEPTH + 1), 0]:
        runs <<= U(8)
        runs |= data[DEPTH - back : len(data) - back]
    return runs


def packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on, which compresses better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(value: pa.BinaryScalar, kind: type) -> np.ndarray:
    """The numbers that :func:`packed` took."""
    planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def tree_part(runs: np.ndarray) -> np.ndarray:
    return (mix(runs >> U(8 * (DEPTH - 1))) % U(TREE_PARTS)).astype(np.int64)


def word_part(words: np.ndarray) -> np.ndarray:
    return (words % U(WORD_PARTS)).astype(np.int64)


class Chunk:
    """Texts laid end to end, each after five line feeds and closed by one, with their runs and words."""

    def __init__(self, data: bytes, lengths: np.ndarray):
        self.data = np.frombuffer(data, np.uint8)
        self.texts = len(lengths)
        ends = np.cumsum(lengths + DEPTH + 1)
        self.starts = ends - lengths - 1
        self.text_of_byte = np.repeat(np.arange(self.texts, dtype=np.int32), lengths + 1)
        scored = np.ones(len(self.data), bool)
        scored[(self.starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
        self.scored = scored

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The runs in order, and the text each is in, some bytes at a time."""
        done = 0
        for start in range(DEPTH, len(self.data), SLICE_BYTES):
            some = slice(start, start + SLICE_BYTES)
            runs = byte_runs(self.data[start - DEPTH : some.stop])[self.scored[some]]
            yield runs, self.text_of_byte[done : done + len(runs)]
            done += len(runs)

    def distinct_runs(self, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct runs in order, and how often each occurs in the training texts."""
        found = [_distinct_runs(runs, training[texts]) for runs, texts in self.runs()]
        return _counted(*(np.concatenate(column) for column in zip(*found)))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word and of each text's end, and the text it is in."""
        gap = (self.data == 32) | (self.data == 10)
        starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
        ends = np.flatnonzero(gap & np.r_[False, ~gap[:-1]])
        with np.errstate(over="ignore"):
            hashes = np.zeros(len(starts), U)
            left = ends - starts
            for i in range(int(left.max(initial=0))):
                some = np.flatnonzero(left > i) if i else slice(None)
                if i == 48:  # the few longer words, one by one
                    for j in np.flatnonzero(left > i):
                        for value in _BYTE_VALUES[self.data[starts[j] + i : ends[j]]]:
                            hashes[j] = hashes[j] * _BASE + value
                    break
                hashes[some] = hashes[some] * _BASE + _BYTE_VALUES[self.data[starts[some] + i]]
            hashes = np.maximum(mix(hashes), U(2))
        texts = np.searchsorted(self.starts, starts, side="right") - 1
        return np.r_[hashes, np.full(self.texts, _END_KEY)], np.r_[texts, np.arange(self.texts)]


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``docs`` as chunks, numbered by task."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices([batch], most=CHUNK_BYTES):
            texts = [normal_text(text.as_py()) for text in part.column("text")]
            data = b"".join(x for text in texts for x in (END * DEPTH, text, END))
            lengths = np.array([len(text) for text in texts], np.int64)
            column = lambda values: pa.array([values])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), column(part.column("doc_id").to_pylist()), column(part.column("training").to_pylist()), column(lengths), pa.array([data])],
                ["chunk", "doc_ids", "training", "lengths", "data"],
            )
            number += 1


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the weights of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(weights[order], starts) if len(keys) else weights


def _distinct_runs(runs: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_counted` for runs and a flag, by sorting plain numbers: a run has 48 bits, so the flag fits in."""
    tagged = runs << U(1)
    tagged |= training
    tagged.sort()
    if not len(tagged):
        return tagged, np.zeros(0, np.int64)
    flags = (tagged & U(1)).astype(np.uint8)
    tagged >>= U(1)
    starts = np.flatnonzero(np.r_[True, tagged[1:] != tagged[:-1]])
    return tagged[starts], np.add.reduceat(flags, starts, dtype=np.int64)


def _dealt(keys: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places in ``keys`` that belong to each part, keys in order."""
    order = np.argsort(parts, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(parts[order]) != 0, True]) if len(keys) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(parts[order[a]]), order[a:b]


def _open_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list, Chunk, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in ("chunk", "doc_ids", "training", "lengths", "data")}
            array = lambda name: row[name].values.to_numpy(zero_copy_only=False)
            yield row["chunk"].as_py(), row["doc_ids"].values, Chunk(row["data"].as_buffer(), array("lengths")), array("training").astype(bool)


ASKED = "chunk long, part long, keys binary, counts binary"


def _asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each chunk holds: distinct words (parts below zero) and runs, with their counts in training texts."""
    for number, _, chunk, training in _open_chunks(batches):
        words, texts = chunk.words()
        rows = []
        for keys, counts, part_of, sign in (
            (*_counted(words, training[texts].astype(np.int64)), word_part, -1),
            (*chunk.distinct_runs(training), tree_part, 1),
        ):
            for part, at in _dealt(keys, part_of(keys)):
                rows.append((number, sign * (part + 1), packed(keys[at]), packed(counts[at].astype(np.uint32))))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["chunk", "part", "keys", "counts"])


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part: its distinct keys and their counts over all chunks. Rows come by part."""
    part, keys, counts, waiting, size = None, np.zeros(0, U), np.zeros(0, np.int64), [], 0

    def settle() -> None:
        nonlocal keys, counts, waiting, size
        keys, counts = _counted(np.concatenate([keys, *(k for k, _ in waiting)]), np.concatenate([counts, *(c for _, c in waiting)]))
        waiting, size = [], 0

    def row() -> pa.RecordBatch:
        settle()
        columns = [[part], [packed(keys)], [packed(counts)], [int(counts.sum())], [int((counts > 0).sum())]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "keys", "counts", "total", "kinds"])

    for batch in batches:
        for of, some, n in zip(batch.column("part").to_pylist(), batch.column("keys"), batch.column("counts")):
            if of != part:
                if part is not None:
                    yield row()
                part, keys, counts = of, np.zeros(0, U), np.zeros(0, np.int64)
            waiting.append((unpacked(some, U), unpacked(n, np.uint32).astype(np.int64)))
            size += len(waiting[-1][0])
            if size > max(len(keys), 1 << 20):
                settle()
    if part is not None:
        yield row()


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 7, brought back to x by the recurrence of the gamma function."""
    product = np.log(x) + sum(np.log(x + i) for i in range(1, 7))
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - product


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _decisions(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of a byte's eight bits: the bits before it, as a number from 1 to 255, and the bit."""
    for k in range(8):
        yield U(1 << k) | (symbols >> U(8 - k)), (symbols >> U(7 - k)) & U(1)


class Level:
    """All decisions under contexts of one length: sorted keys (context, then decision), counts, and the estimate's weight."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        self.weight = np.ones(len(keys))
        self.log_mixed = log_estimate(zeros, ones)

    @staticmethod
    def of_runs(runs: np.ndarray, counts: np.ndarray, depth: int) -> Level:
        contexts, symbols = (runs >> U(8 * (DEPTH - depth + 1))) << U(8), runs & U(255)
        pairs, sums = _counted(contexts | symbols, counts)
        keys, ones = [], []
        for before, bit in _decisions(pairs & U(255)):
            keys.append((pairs >> U(8) << U(8)) | before)
            ones.append(np.where(bit == 1, sums, 0))
        keys, total = np.concatenate(keys), np.tile(sums, 8)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        ones = np.add.reduceat(np.concatenate(ones)[order], starts).astype(float)
        return Level(keys[order][starts], np.add.reduceat(total[order], starts) - ones, ones)

    def mix_below(self, log_children: np.ndarray) -> None:
        """Weigh the estimate of each context, half and half at first, against the product of its longer contexts."""
        own = self.log_mixed
        self.log_mixed = np.logaddexp(own, log_children) - np.log(2)
        self.weight = np.exp(own - np.log(2) - self.log_mixed)

    def parents(self) -> np.ndarray:
        """The keys one level up, where contexts lack their oldest byte."""
        return (self.keys >> U(16) << U(8)) | (self.keys & U(255))


def build_levels(runs: np.ndarray, counts: np.ndarray) -> dict[int, Level]:
    """Levels of five down to two bytes of context, from training counts over zero."""
    levels = {DEPTH: Level.of_runs(runs, counts, DEPTH)}
    for depth in range(DEPTH - 1, 1, -1):
        level, below = Level.of_runs(runs, counts, depth), levels[depth + 1]
        level.mix_below(np.bincount(np.searchsorted(level.keys, below.parents()), below.log_mixed, len(level.keys)))
        levels[depth] = level
    return levels


def _parts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part, keys, counts in zip(batch.column("part").to_pylist(), batch.column("keys"), batch.column("counts")):
            yield part, unpacked(keys, U), unpacked(counts, np.int64)


def _tops(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What one-byte contexts need to know of the two-byte contexts below them."""
    for _, runs, counts in _parts_of(batches):
        if counts.any():
            level = build_levels(runs[counts > 0], counts[counts > 0])[2]
            keys, at = np.unique(level.parents(), return_inverse=True)
            sums = [np.bincount(at, values) for values in (level.zeros, level.ones, level.log_mixed)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (keys.astype(np.int64), *sums))), ["key", "zeros", "ones", "log_mixed"])


def top_levels(parts: DataFrame) -> dict[int, Level]:
    """Levels of one and no byte of context. They have at most 256 * 255 and 255 decisions, so they go through the driver."""
    rows = parts.mapInArrow(_tops, "key long, zeros double, ones double, log_mixed double").groupBy("key")
    table = rows.agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "log_mixed"))).orderBy("key").toArrow()
    keys, zeros, ones, log_mixed = (table.column(i).to_numpy() for i in range(4))
    one = Level(keys.astype(U), zeros, ones)
    one.mix_below(log_mixed)
    keys, at = np.unique(one.parents(), return_inverse=True)
    none = Level(keys, *(np.bincount(at, values, len(keys)) for values in (one.zeros, one.ones)))
    none.mix_below(np.bincount(at, one.log_mixed, len(keys)))
    return {1: one, 0: none}


def log10_probabilities(runs: np.ndarray, levels: dict[int, Level]) -> np.ndarray:
    """Log10 probability of the last byte of each run after the others. Contexts that training lacks leave it to shorter ones."""
    total = np.zeros(len(runs))
    for before, bit in _decisions(runs & U(255)):
        mixed, seen = np.full(len(runs), 0.5), np.zeros(len(runs), bool)
        for depth in range(DEPTH, -1, -1):
            level = levels[depth]
            if not len(level.keys):
                continue
            keys = (runs >> U(8 * (DEPTH - depth + 1)) << U(8)) | before
            at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
            known = level.keys[at] == keys
            own = (np.where(bit == 1, level.ones[at], level.zeros[at]) + 0.5) / (level.zeros[at] + level.ones[at] + 1)
            weight = np.where(seen, level.weight[at], 1.0)
            mixed = np.where(known, weight * own + (1 - weight) * mixed, mixed)
            seen |= known
        total += np.log10(mixed)
    return total


def _answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each request with a value for each key. Rows come by part, its table first."""
    keys, values = np.zeros(0, U), np.zeros(0)
    for batch in batches:
        rows = []
        for chunk, part, asked, held in zip(*(batch.column(name) for name in ("chunk", "part", "keys", "values"))):
            some = unpacked(asked, U)
            if not chunk.is_valid:
                keys, values = some, unpacked(held, np.float32)
            else:
                rows.append((chunk.as_py(), part.as_py(), packed(values[np.searchsorted(keys, some)])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["chunk", "part", "values"])


class Lookup:
    """Places of numbers in a sorted array: by a table of hashes, and by bisection where two share a slot."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.shift = keys, U(64 - max(int(len(keys)).bit_length() + 2, 4))
        self.table = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.table[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * _BASE >> self.shift

    def __call__(self, asked: np.ndarray) -> np.ndarray:
        found = self.table[self._slot(asked)]
        missed = np.flatnonzero(self.keys[found] != asked)
        found[missed] = np.searchsorted(self.keys, asked[missed])
        return found


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``), learned from the rows where ``training`` is true.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those
    in training texts, and ``train_tokens`` all tokens of those. ``base_score``
    is the log10 probability of the tokens by their counts alone, one added to
    each; ``score`` is that of the text by context-tree weighting, and
    ``bits_per_byte`` the same as code length. Case of A-Z and the kind and
    amount of white space don't count.

    A null or empty text is its end alone. A null ``training`` counts as
    false. Without training texts every bit has probability one half. Repeated
    rows are scored each; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spark, folder = docs.sparkSession, f"{checkpoint_root(docs.sparkSession)}/context-tree/{uuid.uuid4().hex}"

    def stored(frame: DataFrame, name: str, rows: int) -> DataFrame:
        # Writers and readers hold a whole row group, so its rows are limited, whatever a file grows to.
        frame.write.options(**{"compression": "zstd", "parquet.block.row.count.limit": rows}).parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    chunks = stored(rows.mapInArrow(_chunks, f"chunk long, doc_ids array<{kind}>, training array<boolean>, lengths array<long>, data binary"), "chunks", GROUP_CHUNKS)
    asked = stored(chunks.mapInArrow(_asked, ASKED), "asked", GROUP_REQUESTS)
    by_part = asked.select("part", "keys", "counts").repartition("part").sortWithinPartitions("part")
    parts = stored(by_part.mapInArrow(_sums, "part long, keys binary, counts binary, total long, kinds long"), "parts", 1)
    tokens, kinds = (x or 0 for x in parts.where("part < 0").agg(F.sum("total"), F.sum("kinds")).first())
    top = spark.sparkContext.broadcast(top_levels(parts.where("part > 0")))

    def valued(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, counts in _parts_of(batches):
            if part < 0:
                # The sign tells whether the word is known.
                values = np.log10((counts + 1) / (tokens + kinds + 1)) * np.where(counts > 0, 1, -1)
            else:
                known = counts > 0
                empty = {depth: Level(*np.zeros((3, 0))) for depth in range(2, DEPTH + 1)}
                values = log10_probabilities(keys, (build_levels(keys[known], counts[known]) if known.any() else empty) | top.value)
            row = [[None], [part], [packed(keys)], [packed(values.astype(np.float32))]]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["chunk", "part", "keys", "values"])

    tables = parts.mapInArrow(valued, "chunk long, part long, keys binary, values binary")
    requests = asked.select("chunk", "part", "keys", F.lit(None).cast("binary").alias("values"))
    answered = tables.unionByName(requests).repartition("part").sortWithinPartitions("part", F.col("chunk").asc_nulls_first())
    answers = answered.mapInArrow(_answers, "chunk long, part long, values binary")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (_, ids, chunk, training), given in zip(_open_chunks([batch]), batch.column("answers")):
                values = {x["part"].as_py(): unpacked(x["values"], np.float32) for x in given.values}

                def held(distinct: np.ndarray, part_of, sign: int) -> np.ndarray:
                    found = np.empty(len(distinct), np.float32)
                    for part, at in _dealt(distinct, part_of(distinct)):
                        found[at] = values[sign * (part + 1)]
                    return found

                words, texts = chunk.words()
                distinct = np.unique(words)
                found = held(distinct, word_part, -1)[Lookup(distinct)(words)]
                distinct, _ = chunk.distinct_runs(training)
                place, known, bits = Lookup(distinct), held(distinct, tree_part, 1), np.zeros(chunk.texts)
                for runs, of in chunk.runs():
                    first = int(of[0]) if len(of) else 0
                    sums = np.bincount(of - first, known[place(runs)])
                    bits[first : first + len(sums)] += sums
                n_tokens = np.bincount(texts, minlength=chunk.texts)
                columns = {
                    "doc_id": ids,
                    "n_tokens": n_tokens,
                    "n_known": np.bincount(texts, found < 0, chunk.texts).astype(np.int64),
                    "train_tokens": np.full(chunk.texts, tokens),
                    "base_score": np.bincount(texts, -np.abs(found), chunk.texts),
                    "score": bits,
                    "bits_per_byte": -bits / np.log10(2) / np.bincount(chunk.text_of_byte, minlength=chunk.texts),
                }
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))

    given = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "values")).alias("answers"))
    return chunks.join(given, "chunk").mapInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    )
