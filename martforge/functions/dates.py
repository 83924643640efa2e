"""Calendar helpers: ``date_key`` (``yyyymmdd`` int) conversions and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def key_to_date(c: str | Column) -> Column:
    """The calendar date a ``yyyymmdd`` key of eight digits names, NULL when it is not a real date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.between(10000101, 99991231), F.try_to_date(c.cast("string"), "yyyyMMdd"))


def date_to_key(c: str | Column) -> Column:
    """``yyyymmdd`` integer of a date."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_dimension(spark: SparkSession, start: str | dt.date, days: int) -> DataFrame:
    """One calendar row per consecutive day from ``start``.

    Columns: date_key (yyyymmdd), full_date, day, month, month_name (English
    name padded with spaces to nine characters), quarter, year, and
    week_number, which counts seven-day blocks from 1 January (1..53), not ISO
    weeks.
    """
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(d.alias("full_date"))
        .select(
            date_to_key("full_date").alias("date_key"),
            "full_date",
            F.dayofmonth("full_date").alias("day"),
            F.month("full_date").alias("month"),
            F.rpad(F.date_format("full_date", "MMMM"), 9, " ").alias("month_name"),
            F.quarter("full_date").alias("quarter"),
            F.year("full_date").alias("year"),
            ((F.dayofyear("full_date") - 1) / 7).cast("int").__add__(1).alias("week_number"),
        )
    )
