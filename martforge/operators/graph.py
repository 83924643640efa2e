"""Clusters of products in the co-purchase graph.

Two products are linked when at least ``min_customers`` distinct customers
bought both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.components import connected_components
from martforge.operators.recommend import co_purchases
from martforge.sources.workspace import reliable_checkpoint


def affinity_edges(products: DataFrame, others: DataFrame, min_customers: int) -> DataFrame:
    """Links (src, dst) of ``products`` to ``others`` (customer_key, product_key, n = 1) with enough shared buyers."""
    shared = co_purchases(products, others).filter(F.col("freq") >= min_customers)
    return shared.select(F.col("anchor_key").alias("src"), F.col("product_key").alias("dst"))


def product_affinity_components(fact: DataFrame, min_customers: int = 3, best_sellers: int = 32) -> DataFrame:
    """product_key, component_id (the smallest key of the cluster) for every product with current lines.

    Links inside a known cluster add nothing.  All products are first linked
    to the best sellers, which puts most of them into one large cluster; then
    only pairs with a product outside it are counted.  Products with fewer
    than ``min_customers`` buyers have no links.  The number of best sellers
    changes the work, never the result.
    """
    bought = reliable_checkpoint(fact.select("customer_key", "product_key").distinct().withColumn("n", F.lit(1).cast("bigint")))
    buyers = reliable_checkpoint(bought.groupBy("product_key").agg(F.count("*").alias("buyers")))
    linkable = bought.join(buyers.filter(F.col("buyers") >= min_customers), "product_key", "left_semi")
    top = buyers.orderBy(F.col("buyers").desc(), F.col("product_key").asc()).limit(best_sellers)
    links = reliable_checkpoint(affinity_edges(linkable, linkable.join(top, "product_key", "left_semi"), min_customers))

    clusters = reliable_checkpoint(connected_components(links))
    largest = clusters.groupBy("component_id").count().orderBy(F.col("count").desc(), "component_id").limit(1)
    inside = clusters.join(largest, "component_id", "left_semi").select(F.col("node").alias("product_key"))
    outside = linkable.join(inside, "product_key", "left_anti")
    linked = connected_components(links.unionByName(affinity_edges(linkable, outside, min_customers)))
    return buyers.join(linked, buyers["product_key"] == linked["node"], "left").select(
        "product_key", F.coalesce("component_id", "product_key").alias("component_id")
    )
