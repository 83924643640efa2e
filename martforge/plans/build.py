"""Warehouse build and reset as catalog tables.

``build_warehouse`` reads each raw table with its declared schema, rejects
dimension rows that break a key or constraint and fact lines whose keys
find no accepted row, writes the six typed dimensions and the fact
(partitioned by order month, ``yyyymm``) as managed tables of a database,
and writes the rejected rows with their reason to quarantine tables.
Every write overwrites, so a rerun yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.versions import current_lines
from martforge.operators import quality
from martforge.schema import DIMENSIONS, Star
from martforge.sources.workspace import reliable_checkpoint

FACT = "fact_order_line"
WAREHOUSE_TABLES = (FACT,) + DIMENSIONS


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def build_warehouse(raw: Star, database: str) -> DataFrame:
    """Build the typed warehouse in ``database``; returns table_name, rows_read, rows_written, rows_quarantined."""
    spark = raw.fact.sparkSession
    accepted = {}
    for table in DIMENSIONS:
        checked = quality.dimension_rejects(raw.table(table), table)
        good = checked.filter(F.col("reason").isNull()).drop("reason")
        good.write.mode("overwrite").saveAsTable(f"`{database}`.`{table}`")
        checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").saveAsTable(
            f"`{database}`.`quarantine_{table}`"
        )
        accepted[table] = spark.table(f"`{database}`.`{table}`")
    # Accepted and rejected lines are written apart; the checks run once for both.
    lines = reliable_checkpoint(quality.fact_rejects(current_lines(raw.fact), accepted))
    good = lines.filter(F.col("reason").isNull()).drop("reason", "key_value")
    good.withColumn("order_month", (F.col("date_key") / 100).cast("int")).write.mode("overwrite").partitionBy(
        "order_month"
    ).saveAsTable(f"`{database}`.`{FACT}`")
    lines.filter(F.col("reason").isNotNull()).write.mode("overwrite").saveAsTable(f"`{database}`.`quarantine_{FACT}`")
    return build_report(raw, database)


def _one_row(spark: SparkSession, **cols) -> DataFrame:
    return spark.range(1).select(*[c.alias(n) for n, c in cols.items()])


def build_report(raw: Star, database: str) -> DataFrame:
    """Rows read, written and quarantined per table, counted from the input and the written tables."""
    spark = raw.fact.sparkSession
    rows = []
    for table in WAREHOUSE_TABLES:
        rows.append(
            _one_row(
                spark,
                table_name=F.lit(table),
                rows_read=raw.table(table).agg(F.count("*")).scalar(),
                rows_written=spark.table(f"`{database}`.`{table}`").agg(F.count("*")).scalar(),
                rows_quarantined=spark.table(f"`{database}`.`quarantine_{table}`").agg(F.count("*")).scalar(),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def reset_warehouse(spark: SparkSession, database: str, drop: bool = False) -> DataFrame:
    """Empty (or drop) the seven warehouse tables, fact first; report rows before and after.

    Only an explicit call does this.  Counts before are taken before any
    table is touched.
    """
    before = {t: spark.table(f"`{database}`.`{t}`").count() for t in WAREHOUSE_TABLES}
    after: dict[str, int | None] = {}
    for t in WAREHOUSE_TABLES:
        if drop:
            spark.sql(f"DROP TABLE `{database}`.`{t}`")
            after[t] = None
        else:
            spark.sql(f"TRUNCATE TABLE `{database}`.`{t}`")
            after[t] = spark.table(f"`{database}`.`{t}`").count()
    return spark.createDataFrame(
        [(t, before[t], after[t]) for t in WAREHOUSE_TABLES],
        "table_name string, rows_before bigint, rows_after bigint",
    )
