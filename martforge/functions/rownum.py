"""Exact row numbers, tiles and ranks over a global order without a one-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.  For
frames that grow with the data (customers, products) the order is computed
in parallel instead:

1. range-partition on the order (Spark samples the boundaries) and sort
   each partition locally;
2. count rows per partition (one small row per partition) and turn the
   counts into offsets with a window over those few rows;
3. row number = partition offset + position inside the partition.

The result is exact whatever boundaries the sampler picks: only balance
depends on them.  The order must be total (end it with a unique key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_row_number(df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ``order`` and ``_rows`` = n (the frame's row count)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _POS_BITS))
    )
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_cnt"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(every).alias("_rows"),
    )
    # One row per partition: a bounded broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
        .drop("_part", "_pos", "_offset")
    )


def tile_of(row_number: str | Column, rows: str | Column, tiles: int) -> Column:
    """NTILE(tiles) of a 1-based row number among ``rows`` rows.

    With q = n div t and r = n mod t the first r tiles hold q + 1 rows and
    the rest q rows; zero-based row i falls in tile i div (q+1) + 1 while
    i < r(q+1), else in r + (i - r(q+1)) div q + 1.
    """
    i = (F.col(row_number) if isinstance(row_number, str) else row_number) - 1
    n = F.col(rows) if isinstance(rows, str) else rows
    q = F.floor(n / tiles)
    r = n - q * tiles
    head = r * (q + 1)
    return F.when(i < head, F.floor(i / (q + 1)) + 1).otherwise(r + F.floor((i - head) / q) + 1).cast("int")


def ntile(df: DataFrame, order: list[Column], tiles: int, name: str) -> DataFrame:
    """Equal-count tiles over a total order, earlier tiles taking the remainder."""
    numbered = with_row_number(df, order, "_rn")
    return numbered.withColumn(name, tile_of("_rn", "_rows", tiles)).drop("_rn", "_rows")


def rank_within(df: DataFrame, group: list[str], value: str, name: str, tiebreak: list[str]) -> DataFrame:
    """SQL ``RANK()`` of ``value`` descending (NULL last) within ``group``, computed in parallel.

    Rows are numbered over (group, value desc nulls last, tiebreak); a row's
    rank is the number of its tie's first row minus the number of its group's
    first row, plus one.  Both firsts are small aggregates joined back.
    """
    order = [F.col(g).asc_nulls_last() for g in group] + [F.col(value).desc_nulls_last()] + [
        F.col(t).asc_nulls_last() for t in tiebreak
    ]
    numbered = with_row_number(df, order, "_rn").drop("_rows")
    gkey = [F.col(g) for g in group]
    firsts_group = numbered.groupBy(*gkey).agg(F.min("_rn").alias("_g0"))
    firsts_tie = numbered.groupBy(*gkey, F.col(value)).agg(F.min("_rn").alias("_t0"))
    cond_g = [numbered[g].eqNullSafe(firsts_group[g]) for g in group]
    out = numbered.join(firsts_group, cond_g).select(numbered["*"], firsts_group["_g0"])
    cond_t = [out[g].eqNullSafe(firsts_tie[g]) for g in group] + [out[value].eqNullSafe(firsts_tie[value])]
    out = out.join(firsts_tie, cond_t).select(out["*"], firsts_tie["_t0"])
    return out.withColumn(name, (F.col("_t0") - F.col("_g0") + 1).cast("int")).drop("_rn", "_g0", "_t0")
