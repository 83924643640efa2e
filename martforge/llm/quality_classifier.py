"""A text quality classifier: naive Bayes log-count ratios under a linear support vector machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.text import text_slices
from martforge.llm.url_filter import bloom_filter, possible_hits

#: Features are byte n-grams of these lengths, and n-grams of the signs "this word repeats the word before", hashed into
#: SLOTS slots.
LENGTHS = (1, 2, 3, 4)
SIGNS = 12
SLOTS = 1 << 16
#: Most labelled texts, of both classes together, that the support vector machine is fitted to.
FIT_ROWS = 6000


def _slot(grams: np.ndarray, n: int) -> np.ndarray:
    return (grams * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(16)


def present_slots(text: bytes, flags: np.ndarray) -> np.ndarray:
    """The slots of all n-grams of ``text``, each once. ``flags`` is all false before and after."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(data) < n:
            break
        gram = (gram[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
        if n in LENGTHS:
            flags[_slot(gram, n)] = True
    words = text.split()
    signs = np.fromiter(map(eq, words, words[1:]), np.uint32)
    if len(signs) >= SIGNS:
        gram = sum(signs[i : len(signs) - SIGNS + 1 + i] << np.uint32(i) for i in range(SIGNS))
        flags[_slot(gram, SIGNS)] = True
    slots = np.flatnonzero(flags)
    flags[slots] = False
    return slots


def _slots_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    flags = np.zeros(SLOTS, bool)
    for batch in text_slices(batches):
        yield batch, (present_slots((text.as_py() or "").encode(), flags) for text in batch.column("text"))


def class_counts(labelled: DataFrame) -> np.ndarray:
    """For either label (0, 1), how many of all labelled texts have each slot. The last column counts the texts."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SLOTS + 1), np.int64)
        for batch, texts in _slots_of(batches):
            for slots, label in zip(texts, batch.column("label").to_pylist()):
                totals[label, slots] += 1
                totals[label, SLOTS] += 1
        slots = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), *map(pa.array, totals[:, slots])], ["slot", "n0", "n1"])

    counts = np.zeros((2, SLOTS + 1))
    rows = labelled.select("text", "label").mapInArrow(counted, "slot long, n0 long, n1 long").groupBy("slot").agg(F.sum("n0"), F.sum("n1"))
    table = rows.toArrow()  # one row for each slot at most
    counts[:, table.column(0).to_numpy()] = [table.column(1).to_numpy(), table.column(2).to_numpy()]
    return counts


def dual_coordinate_descent(texts: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: float, rounds: int, seed: int) -> np.ndarray:
    """Weights of a linear hinge-loss model over the slots of ``texts``, scaled by ``ratios`` and to unit length.

    Each round improves every dual variable once, in seeded order. The last
    weight is the bias.
    """
    weights, alphas = np.zeros(SLOTS + 1), np.zeros(len(texts))
    lengths = [max(np.sqrt(ratios[slots] @ ratios[slots]), 1e-9) for slots in texts]
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(texts)):
            slots, values = texts[i], ratios[texts[i]] / lengths[i]
            slope = signs[i] * (weights[slots] @ values + weights[SLOTS]) - 1
            change = min(max(alphas[i] - slope / (values @ values + 1), 0.0), cost) - alphas[i]
            if change:
                alphas[i] += change
                weights[slots] += change * signs[i] * values
                weights[SLOTS] += change * signs[i]
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Weights by slot, and the logistic curve that turns a margin into a probability of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, slots: np.ndarray) -> float:
        values = self.ratios[slots]
        return float(values @ self.weights[slots] / max(np.sqrt(values @ values), 1e-9) + self.weights[SLOTS])

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make a logistic curve of ``margins`` most likely, by Newton steps with a light prior."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * (found - [1.0, 0.0])
        found = found + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        found[0] = min(max(found[0], 0.0), 50.0)
    return float(found[0]), float(found[1])


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, cost: float = 1.0, rounds: int = 12, seed: int = 0) -> QualityModel:
    """Learn label 1 against label 0 from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    The class counts cover every labelled text. The support vector machine is
    fitted on the driver to at most ``fit_rows`` of them, chosen by a hash of
    ``doc_id``; a fifth of these calibrate the probabilities. Rows without an
    id, or with a label other than 0 and 1, are not learned from. With fewer
    than two classes the model gives every text the share of label 1.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    usable = labels.where("label in (0, 1) and doc_id is not null")
    known = usable.select(F.col("doc_id").cast(kind).alias("doc_id"), F.col("label").cast("int").alias("label"))
    # Most texts without a label stop at the filter; the others are shuffled to their labels, whose number has no bound.
    keyed = docs.select("doc_id", "text", F.col("doc_id").alias("key"))
    likely = possible_hits(keyed, bloom_filter(known.select(F.col("doc_id").alias("key"))))
    counts = class_counts(likely.join(known.hint("merge"), "doc_id"))
    texts = counts[:, SLOTS]
    seen = counts[:, :SLOTS] + 1
    ratios = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    if not texts.all():
        prior = (texts[1] + 0.5) / (texts.sum() + 1)
        return QualityModel(ratios, np.zeros(SLOTS + 1), 0.0, float(np.log(prior / (1 - prior))))

    chosen = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(fit_rows)

    def indicators(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _slots_of(batches):
            packed = [slots.astype(np.uint16).tobytes() for slots in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())], ["doc_id", "label", "slots"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(indicators, f"doc_id {kind}, label int, slots binary")
    sample = sample.toArrow().sort_by("doc_id")
    slots = [np.frombuffer(x.as_buffer(), np.uint16) for chunk in sample.column("slots").chunks for x in chunk]
    is_good = sample.column("label").to_numpy()
    held = np.arange(len(slots)) % 5 == 0
    fitted = np.flatnonzero(~held) if 0 < is_good[~held].mean() < 1 else np.arange(len(slots))
    weights = dual_coordinate_descent([slots[i] for i in fitted], ratios, np.where(is_good[fitted] == 1, 1.0, -1.0), cost, rounds, seed)
    model = QualityModel(ratios, weights, 1.0, 0.0)
    margins = np.array([model.margin(row) for row in slots])
    return QualityModel(ratios, weights, *_logistic_curve(margins[held], is_good[held]))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``.

    Only the text counts. Null and empty texts have no n-grams and get the
    model's bias. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slots_of(batches):
            margins = np.array([shared.value.margin(slots) for slots in texts])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.probability(margins))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def good(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _slots_of(batches):
            margins = np.array([shared.value.margin(slots) for slots in texts])
            yield batch.filter(pa.array(shared.value.probability(margins) >= least))

    return docs.mapInArrow(good, docs.schema)
