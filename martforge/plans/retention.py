"""Data retention: personal data of customers who left long ago goes, sales figures stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.warehouse import business_id

ERASED = "ERASED-"
PERSONAL = ("gender", "age_group", "city", "registration_date")


def retained_customers(customers: DataFrame, fact: DataFrame, active_from: dt.date) -> DataFrame:
    """``customers`` with the personal data of inactive persons erased.

    A person is all rows of one business id; a row without an id is a person
    alone. A person is active if any of their rows registered, or any of their
    keys has an order line of ``fact`` (current lines), on ``active_from`` or
    later. Their rows stay as they are. In all others the id names only the
    key, and the columns of ``PERSONAL`` are null. Key, region and segment
    stay, so revenue by segment does too.
    """
    buyers = fact.where(F.col("date_key") >= int(active_from.strftime("%Y%m%d"))).select(F.col("customer_key").alias("_buyer")).distinct()
    # No business id starts with a space, so a key after one is nobody else's.
    rows = customers.withColumn("_person", F.coalesce(business_id("customer_id"), F.concat(F.lit(" "), "customer_key")))
    recent = rows.where(F.col("registration_date") >= F.lit(active_from)).select("_person")
    bought = rows.join(buyers, F.col("customer_key") == F.col("_buyer"), "left_semi").select("_person")
    active = recent.union(bought).distinct().select(F.col("_person").alias("_active"))
    erased = {"customer_id": F.concat(F.lit(ERASED), "customer_key")} | {name: F.lit(None) for name in PERSONAL}
    kept = F.col("_active").isNotNull()
    return rows.join(active, F.col("_person") == F.col("_active"), "left").select(
        *[F.when(kept, F.col(name)).otherwise(erased[name]).alias(name) if name in erased else name for name in customers.columns]
    )


def enforce_retention(table: str, fact: DataFrame, active_from: dt.date, folder: str) -> str:
    """Replace the rows of the stored customer table ``table`` by ``retained_customers``.

    They are written to ``folder``, which must not exist yet, and then the
    table moves there in one step: a stop before it leaves the table as it
    was, and a rerun gives the same rows. The fact is only read.

    Returns the folder that the table had before. It still holds the erased
    data and no longer belongs to the table: delete it once no reader uses it.
    """
    spark = fact.sparkSession
    before = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    retained_customers(spark.table(table), fact, active_from).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    return before
