"""Joining documents whose five-word shingles overlap, with Bayesian pruning of MinHash candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.components import connected_components
from martforge.llm.row_keys import with_row_keys
from martforge.llm.text import WORD, mix, split_words, text_slices, windows, word_hashes
from martforge.sources.workspace import reliable_checkpoint

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8

#: Texts meet when all MinHash values of one band agree. A pair at the least similarity meets nowhere with
#: probability (1 - 0.8**7)**44, three in 100,000; at 0.9 it is less than one in 10**12.
BANDS, BAND_VALUES = 44, 7
#: MinHash values compared by turns, and the chance of reaching the least similarity below which a pair is dropped.
STEP, STEPS, TOLERANCE = 32, 4, 1e-6
#: Words in one block of a group of similar texts. Larger groups are compared block by block.
BLOCK_WORDS = 300_000

_FACTORS = mix(np.arange(1, BANDS * BAND_VALUES + 1)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes with their rows, then word hashes with their rows. A text of one to four words is one shingle."""
    words, rows = split_words(texts)
    hashes = word_hashes(words)
    found, starts = windows(hashes, rows, SHINGLE_WORDS)
    counts = np.bincount(rows, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    firsts = np.searchsorted(rows, short)
    with np.errstate(over="ignore"):
        whole = [mix(hashes[a : a + n] * np.arange(1, n + 1, dtype=np.uint64)).sum(dtype=np.uint64) for a, n in zip(firsts, counts[short])]
    at = np.r_[rows[starts], short]
    order = np.argsort(at, kind="stable")
    return np.r_[found, np.array(whole, np.uint64)][order], at[order], hashes, rows


def min_hashes(hashes: np.ndarray, starts: np.ndarray, values: int) -> np.ndarray:
    """``values`` MinHash values, by row, of the consecutive sets of ``hashes`` that begin at ``starts``."""
    found = np.empty((values, len(starts)), np.uint32)
    for i in range(values):
        found[i] = np.minimum.reduceat((hashes * _FACTORS[i] >> np.uint64(32)).astype(np.uint32), starts)
    return found.T


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found, at, hashes, rows = shingles(batch.column("text"))
        if not len(at):
            continue
        held, starts = np.unique(at, return_index=True)
        values = min_hashes(found, starts, BANDS * BAND_VALUES).astype(np.uint64)
        word_starts = np.searchsorted(rows, held)
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        with np.errstate(over="ignore"):
            bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(held), axis=0)
            for i in range(BAND_VALUES):
                bands = mix(bands) + values[:, i::BAND_VALUES]
            texts = [np.add.reduceat(mix(hashes ^ mix(place + salt)), word_starts).view(np.int64) for salt in (1, 1 << 40)]
        columns = [
            batch.column("doc_id").take(pa.array(held)),
            *map(pa.array, texts),
            pa.array(np.bincount(rows, minlength=batch.num_rows)[held]),
            pa.FixedSizeListArray.from_arrays(mix(bands).view(np.int64).ravel(), BANDS).cast(pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_a", "text_b", "size", "bands"])


def least_matches(similarity: float = LEAST_SIMILARITY, tolerance: float = TOLERANCE) -> list[int]:
    """For 32, 64, ... compared MinHash values, the fewest equal ones that keep a pair.

    From a uniform prior, m equal values of n leave the similarity a
    Beta(m + 1, n - m + 1) distribution. Its tail beyond ``similarity`` is the
    chance of at most m successes in n + 1 draws of that probability.
    """
    needed = []
    for n in range(STEP, STEP * STEPS + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return needed


def compare_block(block: pa.Table) -> pa.Table:
    """Links among the texts of one block, or between those of two: ``doc_id``, ``links`` and ``low``.

    ``links`` counts linked documents, copies included; ``low`` is the
    smallest id that the links of this block connect the text to.
    """
    two_sided = block.column("left")[0] != block.column("right")[0]
    if two_sided and len(block.column("side").unique()) == 1:
        # The other block is empty, and the links within this one are counted on their own.
        none = block.column("doc_id")[:0]
        return pa.table({"doc_id": none, "links": pa.array([], pa.int64()), "low": none})
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    ids = block.column("doc_id").combine_chunks()
    block = block.filter(pa.concat_arrays([pa.array([True]), pc.not_equal(ids[1:], ids[:-1])])).combine_chunks()
    text = block.column("text").combine_chunks()
    found, at, _, _ = shingles(text)
    n = block.num_rows
    order = np.lexsort((found, at))
    found, at = found[order], at[order]
    fresh = np.r_[True, (found[1:] != found[:-1]) | (at[1:] != at[:-1])]
    found, at = found[fresh], at[fresh]
    starts = np.searchsorted(at, np.arange(n))
    ends = np.searchsorted(at, np.arange(n), side="right")
    values, terms = min_hashes(found, starts, STEP * STEPS), np.unique(found, return_inverse=True)[1]
    side, copies = block.column("side").to_numpy(), block.column("copies").to_numpy()
    needed, marked = least_matches(), np.zeros(len(terms), bool)
    links, labels = np.zeros(n, np.int64), np.arange(n)
    for i in range(n):
        others = np.arange(i + 1, n)
        if two_sided:
            others = others[side[others] != side[i]]
        equal = np.zeros(len(others), np.int64)
        for step, least in enumerate(needed):
            part = slice(step * STEP, (step + 1) * STEP)
            equal = equal + (values[others, part] == values[i, part]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
            if not len(others):
                break
        if not len(others):
            continue
        own = terms[starts[i] : ends[i]]
        marked[own] = True
        if len(others) < 20:
            shared = np.array([np.count_nonzero(marked[terms[starts[j] : ends[j]]]) for j in others])
        else:
            sums = np.r_[0, np.cumsum(marked[terms])]
            shared = sums[ends[others]] - sums[starts[others]]
        marked[own] = False
        # shared / union >= 4/5, in whole numbers
        others = others[9 * shared >= 4 * (len(own) + ends[others] - starts[others])]
        links[i] += copies[others].sum()
        links[others] += copies[i]
        if len(others):
            joined = np.unique(labels[np.r_[i, others]])
            labels[np.isin(labels, joined)] = joined[0]
    linked = np.flatnonzero(links)
    ids = block.column("doc_id")
    return pa.table({"doc_id": ids.take(pa.array(linked)), "links": links[linked], "low": ids.take(pa.array(labels[linked]))})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles, without regard to the case of A-Z, is 0.8 or more.
    ``n_links`` counts the documents linked to this one, exact copies
    included. Links join documents into classes, named by their smallest id.

    Equal texts are compared once. Distinct texts that share a band of MinHash
    values form groups, within which all pairs are compared: first by MinHash
    values, 32 at a time, dropping pairs that will hardly reach 0.8, then
    exactly. A large group is cut into blocks, and each pair of blocks is a
    task of its own that returns a row for each text, never one for each pair.

    Null and empty texts are linked to nothing and are a class of their own.
    Rows that repeat a ``doc_id`` count as copies if their texts are equal;
    else the first of the texts in order stands for all. A null ``doc_id`` has
    no class and no links. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    prints = reliable_checkpoint(texts.mapInArrow(_fingerprints, f"doc_id {kind}, text_a long, text_b long, size long, bands array<long>"))
    distinct = prints.groupBy("text_a", "text_b").agg(F.min(F.struct("doc_id", "size", "bands")).alias("first"), F.count("*").alias("copies"))
    distinct = reliable_checkpoint(distinct.select("text_a", "text_b", "first.*", "copies"))

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    meeting = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    met = banded.join(meeting, "band").where("doc_id != low").select(F.col("doc_id").alias("src"), F.col("low").alias("dst")).distinct()
    groups = connected_components(met).select(F.col("node").alias("doc_id"), F.col("component_id").alias("group"))

    members = distinct.select("doc_id", "size", "copies").join(groups, "doc_id")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_WORDS).cast("int").alias("blocks"))
    sided = (
        members.join(blocks, "group")
        .withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "copies", "group", "side", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"))
    )
    compared = texts.join(sided, "doc_id").groupBy("group", "left", "right").applyInArrow(compare_block, f"doc_id {kind}, links long, low {kind}")
    compared = reliable_checkpoint(compared)
    classes = connected_components(compared.select(F.col("doc_id").alias("src"), F.col("low").alias("dst")))
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    linked = links.join(classes, links["doc_id"] == classes["node"]).select("doc_id", "links", "component_id")

    named = distinct.select("text_a", "text_b", "doc_id", "copies").join(linked, "doc_id", "left").select(
        "text_a", "text_b", F.coalesce("component_id", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    with_words = prints.join(named, ["text_a", "text_b"]).select("doc_id", "class_id", "n_links")
    wordless = docs.where(F.isnull("doc_id") | ~F.coalesce(F.col("text").rlike(WORD), F.lit(False)))
    return with_words.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the first row, by id, of each class of near duplicates; rows keep all their columns.

    Each row is judged by its own text, also if its id is null or repeated.
    Documents without words stay.
    """
    keyed, key = with_row_keys(docs)
    classes = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    dropped = reliable_checkpoint(classes.where("doc_id != class_id").select(F.col("doc_id").alias(key)))
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)
