"""Current order lines with running totals per date and per basket.

``LineVersionStore`` applies batches of line versions.  For every line whose
version changes it takes the old version's measures off its date and basket
and adds the new one's, so only the totals that a batch touches are worked
out again.  Lines and basket totals are kept in layers, one for each batch,
so a batch costs about what it brings; readers put the layers together.
Lines, totals and the batch's mark are published together: after a stop the
batch is applied again from the same start, and a batch that was already
applied changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.versions import current_lines
from martforge.plans.upsert import LINES, MAX_LAYERS, MAX_PARTS, RANGE_SIZE, write_layer
from martforge.schema import RAW_DDL
from martforge.sources.snapshots import PART, SnapshotStore
from martforge.sources.workspace import reliable_checkpoint

MEASURES = ("date_key", "customer_key", "net_amount", "profit_amount")
TOTALS = {
    "lines": "bigint",
    "priced_lines": "bigint",
    "revenue": "decimal(25,2)",
    "profit_lines": "bigint",
    "profit": "decimal(25,2)",
}
TOTALS_DDL = ", ".join(f"{name} {kind}" for name, kind in TOTALS.items())
DATES_DDL = f"date_key int, {TOTALS_DDL}"
BASKETS_DDL = f"customer_key bigint, date_key int, {TOTALS_DDL}"
BASKET = ["customer_key", "date_key"]
#: As many repeated keys are sent to every task, at most; more are joined by a shuffle.
SENT_KEYS = 2_000_000


def month_part() -> Column:
    """The part that holds the totals of a date."""
    return F.pmod(F.floor(F.col("date_key") / 100), F.lit(MAX_PARTS)).cast("int")


def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in TOTALS.items()])


def keys_in_both(some: DataFrame, others: DataFrame) -> DataFrame:
    """The distinct ``order_line_key`` that two frames share.

    Each frame's keys become one bit mask for every 64 consecutive keys.
    Lines are numbered as they arrive, so few masks meet instead of all keys.
    """
    def masks(rows: DataFrame, name: str) -> DataFrame:
        bit = F.expr("shiftleft(1L, cast(order_line_key & 63 as int))")
        return rows.groupBy(F.shiftright("order_line_key", 6).alias("block")).agg(F.bit_or(bit).alias(name))

    both = masks(some, "some").join(masks(others, "others"), "block").withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
    shared = F.getbit(F.col("some").bitwiseAND(F.col("others")), F.col("place")) == 1
    return both.where(shared).select((F.shiftleft("block", 6) + F.col("place")).alias("order_line_key"))


class LineVersionStore:
    """Current lines and their totals under ``folder``.

    Marks must rise from batch to batch.  A stream's batch numbers do, as long
    as the store is used with one stream checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, range_size: int = RANGE_SIZE):
        self.store = SnapshotStore(spark, folder)
        self.range_size = range_size
        self.updates_path = f"{folder}/date_updates"

    def apply_batch(self, batch: DataFrame, mark: int) -> None:
        """Apply one batch of line versions (call through ``foreachBatch``)."""
        held = self.store.mark()
        if held is not None and mark <= held:
            return
        layer = write_layer(self.store, batch, self.range_size)
        if layer is None:
            return
        written = {LINES: layer}
        stored = self.store.read(LINES, RAW_DDL["fact_order_line"], self.store.parts_in(layer[0]))
        if not layer[1]:
            # The layer is the batch itself, from which only the needed columns are read.
            batch = self.store.spark.read.schema(RAW_DDL["fact_order_line"]).parquet(layer[0])
        changes, months = self._write_changes(batch, stored)
        if months:
            written["baskets"] = self._basket_layer(changes, months)
            by_date = reliable_checkpoint(summed(self._read_baskets(changes), ["date_key"]))
            dates = reliable_checkpoint(summed(self.dates(months).unionByName(by_date), ["date_key"]))
            left = dates.filter(F.col("lines") > 0).withColumn(PART, month_part())
            written["dates"] = (self.store.write_parts(left.repartitionByRange(PART, "date_key")), months)
            updated = dates.join(by_date.select("date_key"), "date_key", "left_semi")
            updated.coalesce(1).write.mode("overwrite").parquet(f"{self.updates_path}/batch={mark}")
        self.store.publish(written, mark)

    def _write_changes(self, batch: DataFrame, stored: DataFrame) -> tuple[str, list[int]]:
        """Write what a batch adds to the totals of baskets; returns the folder and its parts."""
        columns = ["order_line_key", *MEASURES, "loaded_at"]
        stored = stored.select(*columns)
        repeated = reliable_checkpoint(keys_in_both(batch, stored))
        if repeated.count() <= SENT_KEYS:
            repeated = F.broadcast(repeated)
        replaced = current_lines(stored.join(repeated, "order_line_key", "left_semi"))
        changes = summed(self._changes(current_lines(batch.select(*columns)), replaced), BASKET)
        folder = self.store.write_parts(changes.withColumn(PART, month_part()))
        return folder, self.store.parts_in(folder)

    def _read_baskets(self, folder: str) -> DataFrame:
        return self.store.spark.read.schema(BASKETS_DDL).parquet(folder).drop(PART)

    def _basket_layer(self, changes: str, months: list[int]) -> tuple[str, list[int]]:
        """The layer to publish for written changes, and the parts that it replaces: those with many layers are summed up."""
        layers = self.store.layers("baskets")
        full = [month for month in months if layers[month] >= MAX_LAYERS]
        if not full:
            return changes, full
        stored = self.store.read("baskets", BASKETS_DDL, full)
        totals = summed(stored.unionByName(self._read_baskets(changes)), BASKET)
        return self.store.write_parts(totals.withColumn(PART, month_part())), full

    def _changes(self, arriving: DataFrame, stored: DataFrame) -> DataFrame:
        """What each changed line adds to its totals, and what its old version takes off."""
        old = stored.select("order_line_key", F.struct(*MEASURES, "loaded_at").alias("old"))
        changed = arriving.join(old, "order_line_key", "left").filter(
            F.col("old").isNull() | (F.col("loaded_at") > F.col("old.loaded_at"))
        )
        versions = F.array(
            F.struct(F.lit(1).alias("sign"), F.struct(*MEASURES).alias("line")),
            F.struct(F.lit(-1).alias("sign"), F.struct(*[F.col(f"old.{m}").alias(m) for m in MEASURES]).alias("line")),
        )
        signed = changed.select(F.explode(versions).alias("v")).select("v.sign", "v.line.*")
        return signed.filter(F.col("date_key").isNotNull()).select(
            "customer_key",
            "date_key",
            F.col("sign").alias("lines"),
            F.when(F.col("net_amount").isNull(), 0).otherwise(F.col("sign")).alias("priced_lines"),
            (F.col("sign") * F.coalesce("net_amount", F.lit(0))).alias("revenue"),
            F.when(F.col("profit_amount").isNull(), 0).otherwise(F.col("sign")).alias("profit_lines"),
            (F.col("sign") * F.coalesce("profit_amount", F.lit(0))).alias("profit"),
        )

    def current_fact(self) -> DataFrame:
        """The current version of every line seen so far (fact columns)."""
        return current_lines(self.store.read(LINES, RAW_DDL["fact_order_line"]))

    def dates(self, parts: list[int] | None = None) -> DataFrame:
        """Totals per ``date_key`` that has current lines."""
        return self.store.read("dates", DATES_DDL, parts)

    def baskets(self, parts: list[int] | None = None) -> DataFrame:
        """Totals per ``customer_key`` and ``date_key`` that have current lines."""
        return summed(self.store.read("baskets", BASKETS_DDL, parts), BASKET).filter(F.col("lines") > 0)

    def date_updates(self) -> DataFrame:
        """New totals of each date that a batch changed, with the batch's mark; no lines: the date is gone."""
        return self.store.spark.read.schema(f"{DATES_DDL}, batch bigint").parquet(self.updates_path)

    def start(self, feed: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the stream that applies every micro-batch of ``feed``."""
        writer = feed.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
