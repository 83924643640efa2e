"""Opening the star: the seven warehouse tables (and price rules) from a folder of Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.versions import current_lines
from martforge.schema import RAW_DDL, Star, struct_type


def read_table(spark: SparkSession, path: str, name: str, declared: bool = True) -> DataFrame:
    """Read ``<path>/<name>.parquet``; with ``declared`` the columns are cast to their declared types."""
    df = spark.read.parquet(os.path.join(path, f"{name}.parquet"))
    if not declared or name not in RAW_DDL:
        return df
    schema = struct_type(RAW_DDL[name])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_star(spark: SparkSession, path: str, current: bool = True) -> Star:
    """Open every table of the star.

    With ``current`` the fact holds only the current version of each order
    line (latest ``loaded_at``, copies collapsed); otherwise the raw feed.
    """
    fact = read_table(spark, path, "fact_order_line")
    return Star(
        date=read_table(spark, path, "dim_date"),
        customer=read_table(spark, path, "dim_customer"),
        product=read_table(spark, path, "dim_product"),
        category=read_table(spark, path, "dim_category"),
        payment=read_table(spark, path, "dim_payment"),
        shipping=read_table(spark, path, "dim_shipping"),
        fact=current_lines(fact) if current else fact,
        price_rules=read_table(spark, path, "price_rules"),
    )
