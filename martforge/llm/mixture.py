"""Mixing sources to target weights, with a cap on how often a source may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.rownum import with_row_number
from martforge.llm.row_keys import free_name, with_row_keys
from martforge.llm.text import WORD
from martforge.sources.workspace import reliable_checkpoint

#: Rows of one source that one sort handles; a larger source is cut into more parts.
PART_ROWS = 1 << 12


def word_count(text: str | Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the given weights in turn over the sources by code point, null last."""
    sources = with_row_number(sizes.select("source").distinct(), [F.col("source").asc_nulls_last()], "_rank")
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int") + 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """``source``, ``source_size``, ``source_docs`` and ``target`` words of each source, by capped water-filling.

    The mix holds ``total_share`` times all words. Each source gets words in
    proportion to its weight, clamped at ``max_epochs`` times its own size;
    what clamped sources leave is shared again among the others by weight,
    until no source exceeds its clamp. If all are clamped the mix is smaller.
    A source without a weight gets none.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    weighed = totals.join(weights, totals["source"].eqNullSafe(weights["source"]), "left").select(
        totals["*"], F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"), (F.col("source_size") * max_epochs).alias("cap")
    )
    sources = reliable_checkpoint(weighed)
    wanted, free = sources.agg(F.sum("source_size") * total_share, F.sum("weight")).first()
    level, clamped = (wanted / free if free else 0.0), 0
    while True:
        full = F.col("cap") <= F.col("weight") * level
        now, filled, free = sources.agg(F.count_if(full), F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if now == clamped or not free:
            break
        level, clamped = (wanted - (filled or 0.0)) / free, now
    return sources.select("source", "source_size", "source_docs", F.least("cap", F.col("weight") * level).alias("target"))


def mix_sources(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Every row of ``sizes`` (``doc_id``, ``source``, ``size``) with its source's figures and ``taken`` words.

    A source's whole repetitions take all its documents. The rest goes through
    the source in a seeded random order and takes documents once more until
    the target is reached, the last one in part, so that each source meets its
    target to the word. Reruns over the same rows take the same words.

    The order is summed in parts: a large source is cut by ranges of the
    random number, so that no task sorts the source as a whole.

    Empty documents take nothing. Repeated rows are mixed each by itself.
    """
    sourced = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]), "left").select(
        sizes["doc_id"], sizes["source"], sizes["size"], "source_size", "source_docs", "target"
    )
    drawn = F.xxhash64(F.lit(seed), "doc_id", "size")
    parts = F.ceil(F.col("source_docs") / PART_ROWS)
    rows = sourced.withColumn("_draw", drawn).withColumn("_part", F.floor((F.col("_draw") / 2.0**64 + 0.5) * parts))
    part_sizes = rows.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_sizes.select(
        F.col("source").alias("_source"), F.col("_part").alias("_of"), F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_offset")
    )
    placed = rows.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of")))
    earlier = Window.partitionBy("source", "_part").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_offset") + F.sum("size").over(earlier) - F.col("size")
    whole = F.floor(F.try_divide(F.col("target"), F.col("source_size")))
    more = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    again = F.greatest(F.lit(0), F.least(F.col("size"), more - start))
    taken = F.coalesce(whole * F.col("size") + again, F.lit(0)).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """:func:`mix_sources` over texts: sizes are words, and the weights go to the sources in turn.

    Nulls: a null text has no words, null is a source of its own, and a null
    ``doc_id`` is returned as it is. An empty table gives no rows.
    """
    sizes = reliable_checkpoint(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(sizes, source_targets(sizes, cyclic_weights(sizes, weights), total_share, max_epochs), seed)


def take_mixture(docs: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """The documents that the mix reads, with all their columns, the words ``taken`` and the ``repetitions`` those are.

    A document comes once however often it is read: a reader takes its text
    ``repetitions`` times, the fraction from the start. Documents of which
    nothing is taken go. Each row is mixed by itself, also if its id is null
    or repeated. Columns of ``docs`` named like the new ones, in any case, are
    replaced.
    """
    keyed, key = with_row_keys(docs)
    mixed = mixed_documents(keyed.select(F.col(key).alias("doc_id"), "source", "text"), weights, total_share, max_epochs, seed).where("taken > 0")
    new = {name: free_name(keyed.columns, name) for name in ("taken", "repetitions")}
    taken = mixed.select(F.col("doc_id").alias(key), F.col("taken").alias(new["taken"]), (F.col("taken") / F.col("size")).alias(new["repetitions"]))
    kept = [name for name in docs.columns if name.lower() not in new]
    return keyed.join(taken, key).select(*kept, *[F.col(column).alias(name) for name, column in new.items()])
