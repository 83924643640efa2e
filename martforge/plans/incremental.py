"""Incremental refresh of the daily revenue mart from newly loaded lines.

Each run takes the feed rows loaded after the stored high-water mark (and up
to an optional cutoff) and updates the totals of just the dates they touch:
those of the new versions and those of the versions they replace.  Lines,
totals and the new mark are published together, so a run with no new rows
changes nothing and a rerun after a stop gives the same mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.money import SUM_TYPE
from martforge.plans.upsert import feed_between
from martforge.streaming.versions import LineVersionStore


class DailyRevenueMart:
    """The daily revenue mart with its high-water mark, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = LineVersionStore(spark, folder)

    def read(self, calendar: DataFrame) -> DataFrame:
        """full_date, daily_revenue; dates without a calendar row share one NULL date."""
        revenue = F.when(F.col("priced_lines") > 0, F.col("revenue"))
        return (
            self.lines.dates()
            .join(calendar.select("date_key", "full_date"), "date_key", "left")
            .groupBy("full_date")
            .agg(F.sum(revenue).cast(SUM_TYPE).alias("daily_revenue"))
        )

    def refresh(self, feed: DataFrame, up_to=None) -> bool:
        """Apply rows loaded since the mark (up to ``up_to``); returns False when there was nothing new."""
        mark = self.lines.store.mark()
        after = None if mark is None else F.timestamp_micros(F.lit(mark))
        new = feed_between(feed, after, up_to)
        latest = new.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        if latest is None:
            return False
        self.lines.apply_batch(new.filter(F.col("loaded_at") <= F.timestamp_micros(F.lit(latest))), latest)
        return True
