"""The order-line feed as a stream of Parquet files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.schema import RAW_DDL, struct_type


def read_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming frame of fact rows from Parquet files under ``folder`` (declared schema)."""
    reader = spark.readStream.schema(struct_type(RAW_DDL["fact_order_line"])).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
