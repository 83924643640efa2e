"""How late and corrected order lines change revenue that was already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.dates import utc_date
from martforge.sources.workspace import reliable_checkpoint


def version_changes(raw_fact: DataFrame) -> DataFrame:
    """``date_key``, ``load_month`` and what the feed changed in that month for lines of that date: ``lines`` and ``revenue``.

    A version of an order line counts from its load month on, until the next
    version replaces it: it is added in one month and taken away in another.
    Months count from year 0. There is a row for every load month with a
    version of that date, also if its changes cancel out.
    """
    versions = raw_fact.groupBy("order_line_key", "loaded_at").agg(F.any_value("date_key").alias("date_key"), F.any_value("net_amount").alias("net"))
    loaded = utc_date("loaded_at")
    month = F.year(loaded) * 12 + F.month(loaded) - 1
    following = F.lead("load_month").over(Window.partitionBy("order_line_key").orderBy("loaded_at"))
    spans = versions.withColumn("load_month", month).withColumn("replaced", following)
    steps = F.array(
        F.struct(F.col("load_month").alias("month"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign")),
    )
    changes = spans.select("date_key", "net", F.inline(steps)).where("month is not null")
    return changes.groupBy("date_key", F.col("month").alias("load_month")).agg(
        F.sum("sign").alias("lines"), F.sum(F.coalesce("net", F.lit(0)) * F.col("sign")).alias("revenue")
    )


def revenue_restatement(raw_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each order month's lines and revenue as known at the end of every load month.

    Columns: year, month, as_of_month (yyyymm), lines, revenue and
    revenue_change against the row before (NULL in the first). An order month
    starts with the first load month that leaves it a line and runs to the
    last load month of the feed. Lines whose date is not in ``calendar`` are
    left out.

    One pass over the feed sums up what each load month changed; every state
    is a running sum over these few rows.
    """
    changes = reliable_checkpoint(version_changes(raw_fact))
    by_month = changes.join(calendar.select("date_key", "year", "month"), "date_key").groupBy("year", "month", "load_month").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    ends = changes.agg(F.min("load_month").alias("first"), F.max("load_month").alias("last")).where("first is not null")
    months = ends.select(F.explode(F.sequence("first", "last")).alias("load_month"))
    # Order months and load months are bounded by the calendar.
    grid = by_month.select("year", "month").distinct().crossJoin(F.broadcast(months))
    so_far = Window.partitionBy("year", "month").orderBy("load_month")
    states = grid.join(by_month, ["year", "month", "load_month"], "left").select(
        "year",
        "month",
        (F.floor(F.col("load_month") / 12) * 100 + F.col("load_month") % 12 + 1).alias("as_of_month"),
        "load_month",
        F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).alias("revenue"),
    )
    begun = states.withColumn("begun", F.max(F.col("lines") > 0).over(so_far)).where("begun")
    return begun.withColumn("revenue_change", F.col("revenue") - F.lag("revenue").over(so_far)).drop("load_month", "begun")
