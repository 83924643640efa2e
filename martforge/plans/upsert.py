"""Keeping one current version per order line in a persistent fact table.

The table is split into parts by ranges of ``order_line_key``.  A merge adds
the batch as a new layer to the parts that it touches and publishes all at
once, so a stop at any point loses no stored line.  Readers get the latest
version of every key among the layers.  Only a part with many layers is
written anew, as one, so a merge costs about what its batch does.

Keeping the latest ``loaded_at`` makes a merge idempotent and independent of
batch order: re-applying a batch, or applying batches in any split or
order, leaves the same table, and an older version never replaces a newer
one.  Consecutive keys share a part, so a batch of new lines rewrites few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.versions import current_lines
from martforge.schema import RAW_DDL, struct_type
from martforge.sources.snapshots import PART, SnapshotStore

RANGE_SIZE = 10_000_000
MAX_PARTS = 4_096  # ranges beyond this number share parts
MAX_LAYERS = 10  # a part with so many is written anew by the next merge that touches it
LINES = "lines"


def line_versions(rows: DataFrame) -> DataFrame:
    """The columns of the fact table, in its order."""
    return rows.select(*struct_type(RAW_DDL["fact_order_line"]).names)


def line_part(range_size: int) -> Column:
    """The part that holds an order line."""
    return F.pmod(F.floor(F.col("order_line_key") / range_size), F.lit(MAX_PARTS)).cast("int")


def parts_of(rows: DataFrame, part: Column) -> list[int]:
    """The distinct parts that rows fall in; at most ``MAX_PARTS``."""
    return [row[0] for row in rows.select(part.alias(PART)).distinct().collect()]


def by_key_range(lines: DataFrame, range_size: int) -> DataFrame:
    """Lines with their part, sorted into tasks so that each part gets few files."""
    return lines.withColumn(PART, line_part(range_size)).repartitionByRange(PART, "order_line_key")


def write_layer(store: SnapshotStore, batch: DataFrame, range_size: int) -> tuple[str, list[int]] | None:
    """Write a batch of line versions as a new layer, to be published; None for an empty batch.

    Returns its folder and the parts that it replaces, which are those with
    many layers.  If there are none, the folder holds the rows of the batch.
    Rows are written by the tasks that read them: as lines arrive roughly in
    the order of their keys, each task writes few parts.
    """
    arriving = line_versions(batch)
    full = [part for part, layers in store.layers(LINES).items() if layers >= MAX_LAYERS]
    if full:
        touched = parts_of(arriving, line_part(range_size))
        full = [part for part in full if part in touched]
    if not full:
        folder = store.write_parts(arriving.withColumn(PART, line_part(range_size)))
        return (folder, full) if store.parts_in(folder) else None
    stored = store.read(LINES, RAW_DDL["fact_order_line"], full)
    return store.write_parts(by_key_range(current_lines(arriving.unionByName(stored)), range_size)), full


class FactTable:
    """A persistent fact table keyed by ``order_line_key`` at ``path``."""

    def __init__(self, spark: SparkSession, path: str, range_size: int = RANGE_SIZE):
        self.store = SnapshotStore(spark, path)
        self.range_size = range_size

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The stored current lines (empty before the first merge)."""
        return current_lines(self.store.read(LINES, RAW_DDL["fact_order_line"], parts))

    def merge(self, batch: DataFrame) -> None:
        """Apply a batch of line versions."""
        layer = write_layer(self.store, batch, self.range_size)
        if layer:
            self.store.publish({LINES: layer})


def feed_between(feed: DataFrame, after, up_to) -> DataFrame:
    """Rows of the feed with ``after < loaded_at <= up_to`` (either bound may be None).

    Bounds are columns (e.g. a scalar subquery over a stored mark) or
    timestamp strings read in the session time zone.
    """
    def bound(v):
        return v if isinstance(v, Column) else F.lit(v).cast("timestamp")

    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("loaded_at") > bound(after))
    if up_to is not None:
        cond = cond & (F.col("loaded_at") <= bound(up_to))
    return feed.filter(cond)
