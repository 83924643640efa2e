"""Stream jobs over the order-line feed and the results they maintain.

* ``fact_stream_upsert`` - the fact table with one current version per line;
* ``daily_revenue_stream`` - lines and revenue per order date;
* ``streaming_overall_kpis`` - the headline KPI row;
* ``hourly_load_monitor`` - rows, distinct lines and late rows per arrival hour.

The fact table takes each micro-batch as a merge, which may be repeated.  The
next two read the running totals of ``LineVersionStore``, which hold every
batch committed so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import key_to_date, utc_date
from martforge.functions.money import PCT_TYPE, SUM_TYPE, mean2, pct, pct_of_count
from martforge.plans.upsert import FactTable
from martforge.streaming.versions import LineVersionStore

LATE_AFTER_DAYS = 2
#: How much later than its hour a row may reach the load monitor.
MONITOR_WAIT = "1 hour"


def daily_revenue_result(store: LineVersionStore) -> DataFrame:
    """date_key, lines, daily_revenue (NULL when all amounts are NULL), from the running totals."""
    revenue = F.when(F.col("priced_lines") > 0, F.col("revenue"))
    return store.dates().select("date_key", "lines", revenue.alias("daily_revenue"))


def overall_kpis_result(store: LineVersionStore) -> DataFrame:
    """The headline KPI row from the running basket totals: customers, then totals."""
    baskets = store.baskets().select(
        "customer_key",
        F.when(F.col("priced_lines") > 0, F.col("revenue")).alias("rev"),
        F.when(F.col("profit_lines") > 0, F.col("profit")).alias("prof"),
    )
    customers = baskets.groupBy("customer_key").agg(
        F.count("*").alias("days"), F.sum("rev").alias("rev"), F.sum("prof").alias("prof"), F.count("rev").alias("n")
    )
    totals = customers.agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast(SUM_TYPE).alias("total_revenue"),
        F.coalesce(F.sum("prof"), F.lit(0)).cast(SUM_TYPE).alias("gross_profit"),
        F.sum("n").alias("baskets"),
        F.count("*").alias("customers"),
        F.count_if(F.col("days") > 1).alias("repeaters"),
    )
    return totals.select(
        "total_revenue",
        "gross_profit",
        F.when(F.col("total_revenue") > 0, pct("gross_profit", "total_revenue")).otherwise(F.lit(0)).cast(PCT_TYPE).alias("profit_margin_pct"),
        F.coalesce(mean2("total_revenue", "baskets"), F.lit(0)).cast(SUM_TYPE).alias("aov"),
        F.coalesce(pct_of_count("repeaters", "customers"), F.lit(0)).cast(PCT_TYPE).alias("repeat_purchase_rate_pct"),
    )


def start_fact_stream(table: FactTable, feed: DataFrame, checkpoint: str):
    """Merge every micro-batch of ``feed`` into the fact table."""
    return (
        feed.writeStream.foreachBatch(lambda batch, _: table.merge(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_version_stream(spark: SparkSession, feed: DataFrame, folder: str, checkpoint: str) -> tuple[LineVersionStore, object]:
    store = LineVersionStore(spark, os.path.join(folder, "versions"))
    return store, store.start(feed, checkpoint)


def hourly_loads(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS, wait: str = MONITOR_WAIT) -> DataFrame:
    """window_start, window_end, rows_arrived, distinct_lines and late_rows for each arrival hour that is over.

    Rows are first summed up by hour and line, which drops repeats, then by
    hour. An hour is over once a row arrives that is later by ``wait``, so
    Spark's state holds the lines of the last hours only. Rows without an
    ``order_line_key`` are heartbeats: they move the clock, so that the last
    hour of a quiet feed is reported too, and count nowhere.
    """
    delay = F.datediff(utc_date("loaded_at"), key_to_date("date_key"))
    timed = feed.select("loaded_at", "order_line_key", F.when(delay > late_after_days, 1).otherwise(0).alias("late")).withWatermark("loaded_at", wait)
    lines = timed.groupBy(F.window("loaded_at", "1 hour").alias("hour"), "order_line_key").agg(
        F.count("order_line_key").alias("rows"), F.sum("late").alias("late")
    )
    hours = lines.groupBy(F.window("hour", "1 hour").alias("hour")).agg(
        F.sum("rows").alias("rows_arrived"), F.count("order_line_key").alias("distinct_lines"), F.sum("late").alias("late_rows")
    )
    return hours.where("rows_arrived > 0").select("hour.start", "hour.end", "rows_arrived", "distinct_lines", "late_rows").toDF(
        "window_start", "window_end", "rows_arrived", "distinct_lines", "late_rows"
    )


def start_load_monitor(feed: DataFrame, folder: str, checkpoint: str):
    """Append each hour of ``feed`` to the Parquet files in ``folder`` once it is over.

    Spark commits the files with the stream's progress: a restart from
    ``checkpoint`` neither loses nor repeats an hour for readers of ``folder``.
    """
    return (
        hourly_loads(feed).writeStream.format("parquet").outputMode("append")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
