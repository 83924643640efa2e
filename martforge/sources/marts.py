"""Publishing the KPI marts as CSV and reading them back with declared types.

Marts are written by the executors (never collected to the driver), one
folder per mart, with a header line; NULL is an empty field and month names
keep their padding.  Reading back uses the declared schema and fails fast on
a malformed value or a missing mart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.schema import MART_DDL, struct_type

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Marts whose size is fixed by the calendar or the category dimension are
# written as one file; the others keep their partitions.
SINGLE_FILE_MARTS = ("overall_kpis", "daily_kpis", "category_kpis", "monthly_growth")


def mart_path(folder: str, name: str) -> str:
    return os.path.join(folder, name)


def write_marts(marts: dict[str, DataFrame], folder: str) -> None:
    """Overwrite every mart under ``folder`` as CSV (one sub-folder per mart)."""
    for name, df in marts.items():
        out = df.coalesce(1) if name in SINGLE_FILE_MARTS else df
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(mart_path(folder, name))


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One published mart with its declared column types; missing files or bad values fail the job.

    Spark parses only columns that a query uses. The filter, true for every row, uses them all, so that a bad value
    in any of them is noticed.
    """
    rows = (
        spark.read.schema(struct_type(MART_DDL[name]))
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .csv(mart_path(folder, name))
    )
    return rows.where(F.hash(*rows.columns) >= -(2**31))


def read_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five marts; raises if any is missing."""
    return {name: read_mart(spark, folder, name) for name in MART_DDL}


def mart_counts(spark: SparkSession, folder: str) -> DataFrame:
    """mart_name, row_count of the published files (read lazily)."""
    frames = [read_mart(spark, folder, n).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("mart_name"), "row_count") for n in MART_DDL]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
