"""Exact token counts of a corpus for every context limit, from one histogram of document lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How a text is cut before byte pairs merge: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the pattern's search could run out of stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Counts the tokens of a text by a rank file: a base64 token and its rank on each line."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encode = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary

    def count(text: str) -> int:
        tokens, at = 0, 0
        for run in LONG_SPACE.finditer(text):
            # By the pattern it is one piece, but for its last character where something follows.
            piece = run.group() if run.end() == len(text) else run.group()[:-1]
            whole = tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=merges, special_tokens={})
            tokens += len(encode(text[at : run.start()])) + len(whole.encode_ordinary(piece))
            at = run.start() + len(piece)
        return tokens + len(encode(text[at:]))

    return count


def encoded_lengths(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a null text has no tokens. Special tokens in a text are ordinary text."""
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks.value)
        for batch in batches:
            lengths = [count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, with totals of the corpus cut at that many tokens.

    ``documents`` have exactly this length and ``documents_from`` this length
    or more. ``truncated_tokens`` is the corpus total when every document is
    cut to ``n_tokens``, ``total_tokens`` the total uncut, and ``quantile``
    the share of documents of this length or less. An empty corpus has no rows.

    The running sums pass over distinct lengths only. There are at most as
    many as the longest document has tokens, however many documents there are.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    shorter = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    return counts.select(
        "n_tokens",
        "documents",
        F.sum("documents").over(longer).alias("documents_from"),
        F.coalesce(F.sum(tokens).over(shorter), F.lit(0)).alias("_shorter_tokens"),
        F.sum(tokens).over(every).alias("total_tokens"),
        F.sum("documents").over(every).alias("_all"),
    ).select(
        "n_tokens",
        "documents",
        "documents_from",
        (F.col("_shorter_tokens") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        "total_tokens",
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("_all")).alias("quantile"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, for limits that no document's length equals too."""
    kept = F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents"))
    return histogram.agg(kept).first()[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens")).first()[0]
