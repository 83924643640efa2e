"""Telling the rows of a table apart where its ids don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.workspace import new_run_folder


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores before it until no column has it. Names are equal whatever their case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column that differs in every row, in the order of ``doc_id`` with nulls last, and its name.

    It is ``doc_id`` where that is never null or repeated. Else the rows are
    numbered in a written copy, so that they keep their numbers when read again.
    """
    key = free_name(docs.columns, "row_key")
    if docs.select("doc_id").groupBy("doc_id").agg(F.count("*").alias("rows")).where("doc_id is null or rows > 1").isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    path = new_run_folder(docs.sparkSession, "row-keys")
    docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), key
