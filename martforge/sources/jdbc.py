"""Extracting whole tables from an operational relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.schema import RAW_DDL, PRIMARY_KEYS, struct_type


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Scan one whole table; with a numeric column and bounds, in ``partitions`` parallel key ranges.

    The bounds only split the range into slices; rows outside them are
    still read (by the first and last slice).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and largest key of a table, asked of the database itself."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = read_jdbc_table(spark, url, q, properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def extract_star(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None, partitions: int = 8, tables=None
) -> dict[str, DataFrame]:
    """Every warehouse table, each read in parallel key ranges and cast to its declared types."""
    out = {}
    for name in tables or list(PRIMARY_KEYS):
        key = PRIMARY_KEYS[name]
        bounds = key_bounds(spark, url, name, key, properties)
        df = read_jdbc_table(spark, url, name, properties, key if bounds else None, bounds, partitions)
        schema = struct_type(RAW_DDL[name])
        lower = {c.lower(): c for c in df.columns}
        out[name] = df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write a frame to a database table (from the executors, one connection per partition)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
