"""Grouping spelling variants: words one letter apart, found by pairs of trie nodes.

A word cut in two is a node of the trie of all words, for its start, and a
node of the trie of all words read backwards, for its end. Two words that
share such a pair of nodes when a letter is skipped are one letter apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.text import text_slices
from martforge.sources.workspace import reliable_checkpoint

#: Runs of letters once A-Z are in lower case: Latin letters with accents, up to U+00FF.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Letters and occurrences that a word needs, and how many times as common a word is as its variants.
LEAST_LETTERS, LEAST_COUNT, LEAST_RATIO = 6, 5, 5
#: Distinct words that a task counts before it hands the counts on.
HELD_WORDS = 1 << 18
#: Words whose paths a task hands on together.
HELD_PATHS = 1 << 12


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with enough letters and occurrences."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in text_slices(batches):
            for text in pc.ascii_lower(batch.column("text")):
                counts.update(word for word in LETTERS.findall(text.as_py() or "") if len(word) >= least_letters)
                if len(counts) >= HELD_WORDS:
                    yield handed(counts)
                    counts = Counter()
        yield handed(counts)

    counts = docs.select("text").mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def shared_letters(a: str, b: str) -> int:
    """Letters that two words have in common from the start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def numbered_paths(batches: Iterable[pa.RecordBatch], carried: dict[int, tuple[str, tuple[int, ...]]]) -> Iterator[tuple[int, str, tuple[int, ...]]]:
    """The range and the word of each row, in order, with the trie nodes on the word's path, root first.

    A node takes its number from the first word that has it: the letters that
    its range holds before it. ``carried`` has the word before each range, and
    its path.
    """
    place = word = None
    for batch in batches:
        for part, following in zip(batch.column("part").to_pylist(), batch.column("word").to_pylist()):
            if place is None:
                place, (word, nodes) = part << 40, carried.get(part, ("", (0,)))
            known = shared_letters(word, following) + 1
            word, nodes = following, nodes[:known] + tuple(range(place + known, place + len(following) + 1))
            place += len(word)
            yield part, word, nodes


def trie_nodes(words: DataFrame) -> DataFrame:
    """``word`` and ``nodes``, the numbers of the trie nodes on its path from the root, for distinct words.

    Tasks hold ranges of the words in order. Each first finds the path of its
    last word within its range; carried from range to range, these paths
    (one for each task) tell every task which nodes its first words share
    with earlier ranges.
    """
    ordered = words.repartitionByRange("word").sortWithinPartitions("word").select("word", F.spark_partition_id().alias("part"))
    ordered = reliable_checkpoint(ordered)

    def last_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for last in numbered_paths(batches, {}):
            first = first or last
        if last:
            yield pa.RecordBatch.from_pylist([{"part": last[0], "first": first[1], "word": last[1], "nodes": last[2]}])

    carried, word, nodes = {}, "", (0,)
    for row in ordered.mapInArrow(last_paths, "part long, first string, word string, nodes array<long>").orderBy("part").toLocalIterator():
        carried[row["part"]] = word, nodes
        # The range's last word shares nodes with earlier ranges as far as its first word does.
        shared = min(shared_letters(word, row["first"]), shared_letters(row["first"], row["word"])) + 1
        word, nodes = row["word"], nodes[:shared] + tuple(row["nodes"][shared:])

    def every_path(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(numbered_paths(batches, carried), HELD_PATHS):
            _, found, nodes = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(nodes, pa.list_(pa.int64()))], ["word", "nodes"])

    return ordered.mapInArrow(every_path, "word string, nodes array<long>")


def _commonest(n: str, word: str) -> Column:
    """Orders words by falling count, then by code points."""
    return F.struct((-F.col(n)).alias("less"), F.col(word).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``nearest`` for the words of ``words`` (``word``, ``n``) that others are one letter apart from.

    ``nearest`` is the commonest of those, as ``less`` (its count, negative)
    and ``word``.

    A pair of nodes with a letter skipped between them is shared by words in
    which that letter is replaced: at most one for each letter of the
    alphabet, and only the two commonest are looked at. The same pair without
    a gap is the one word in which the letter is left out.
    """
    backwards = trie_nodes(words.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("nodes").alias("ends"))
    paths = reliable_checkpoint(words.join(trie_nodes(words).withColumnRenamed("nodes", "starts"), "word").join(backwards, "word"))
    letters = F.length("word")

    at = F.explode(F.sequence(F.lit(0), letters - 1)).alias("at")
    skipped = paths.select("word", "n", "starts", "ends", at).select(
        F.get("starts", F.col("at")).alias("start"),
        F.get("ends", F.length("word") - F.col("at") - 1).alias("end"),
        "word",
        "n",
        # Leaving out any letter of a run gives the same word; the run's first stands for all.
        ((F.col("at") == 0) | (F.expr("substring(word, at + 1, 1) != substring(word, at, 1)"))).alias("first_of_run"),
    )
    cut = F.explode(F.sequence(F.lit(0), letters)).alias("at")
    whole = paths.select("word", "n", "starts", "ends", cut).select(
        F.get("starts", F.col("at")).alias("start"), F.get("ends", F.length("word") - F.col("at")).alias("end"), F.col("word").alias("shorter"), F.col("n").alias("shorter_n")
    )

    same = Window.partitionBy("start", "end")
    ranked = same.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    top, second = F.first(_commonest("n", "word")).over(ranked), F.nth_value(_commonest("n", "word"), 2).over(ranked)
    replaced = (
        skipped.select("word", (F.count("*").over(same) - 1).alias("near"), top.alias("top"), second.alias("second"))
        .where("near > 0")
        .select("word", "near", F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top")).alias("nearest"))
    )
    left_out = skipped.where("first_of_run").join(whole, ["start", "end"])
    shorter = left_out.select("word", F.lit(1).alias("near"), _commonest("shorter_n", "shorter").alias("nearest"))
    longer = left_out.select(F.col("shorter").alias("word"), F.lit(1).alias("near"), _commonest("n", "word").alias("nearest"))
    found = replaced.unionByName(shorter).unionByName(longer)
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("nearest").alias("nearest"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends, for rows with a form.

    Each round doubles the steps that a row has followed. A form is always
    commoner than its word, so the rounds end.
    """
    followed = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = followed.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reliable_checkpoint(followed.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")))
        followed = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return followed


def spelling_forms(docs: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """The words of ``docs`` (``text``), each with the word that it is taken for a misspelling of.

    Words are runs of Latin letters, without regard to the case of A-Z, of at
    least six letters and five occurrences. Two are near if one inserted,
    deleted or replaced letter parts them. The ``form`` of a word is the
    commonest near word (ties: the first by code points) if that is at least
    ``least_ratio`` times as common, else null.

    Returns ``word``, ``form``, ``root`` (the last form when forms are
    followed; the word itself without one), ``n`` occurrences, ``n_near``
    near words and ``form_n``, the form's occurrences. Null and empty texts
    have no words, repeated rows count each, and a corpus without words gives
    no rows.
    """
    words = reliable_checkpoint(word_counts(docs))
    near = words.join(near_words(words), "word", "left")
    formed = F.when(-F.col("nearest.less") >= least_ratio * F.col("n"), F.col("nearest"))
    formed = reliable_checkpoint(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), formed.alias("_form")))
    formed = formed.select("word", F.col("_form.word").alias("form"), "n", "n_near", (-F.col("_form.less")).alias("form_n"))
    return formed.join(roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
