"""Order-line versions: picking the current row of every order line.

The fact feed holds one row per *version* of an order line.  Re-sent lines are
exact copies (same ``order_line_key`` and ``loaded_at``); corrections arrive as
a new row with the same key and a later ``loaded_at``.  The current version is
the row with the latest ``loaded_at``; copies are equal in every column, so any
one of them represents the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_lines(fact: DataFrame, key: str = "order_line_key", version: str = "loaded_at") -> DataFrame:
    """One row per order line: its latest version, copies collapsed.

    Planned as ``row_number() = 1`` over ``key`` ordered by ``version``
    descending, which Spark turns into a ``WindowGroupLimit`` on both sides of
    the shuffle: each map task keeps only its newest row per key before the
    exchange, so re-sent copies and old versions never cross the network.
    Columns not used downstream are pruned through the window by Catalyst.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return fact.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")
