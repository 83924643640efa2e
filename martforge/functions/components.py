"""Connected components of large graphs, in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.workspace import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest node it can reach, for every node of ``src``/``dst`` edges.

    Alternates two steps: every node links its larger neighbours to the
    smallest node near it, then its smaller ones. Each step keeps components
    whole, and a path of n nodes shrinks to a star in about log n rounds.
    The loop ends when a round changes nothing. A node that many edges name is
    only ever summed up or joined, never gathered in one place.
    """
    ends = reliable_checkpoint(edges.where("src is not null and dst is not null").select("src", "dst").distinct())
    nodes = ends.select(F.col("src").alias("node")).union(ends.select("dst")).distinct()
    links = ends.where("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        nearest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("root"))
        large = both.join(nearest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
        nearest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = large.join(nearest, "node").where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        links = reliable_checkpoint(small.unionByName(nearest.select("node", F.col("root").alias("low"))).distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links, "node", "left").select("node", F.coalesce("low", "node").alias("component_id"))
