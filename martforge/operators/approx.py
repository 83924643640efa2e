"""Approximate aggregates: distinct customers (HyperLogLog++), quantiles (Greenwald-Khanna) and top products.

These run as partial aggregations: each task builds a small sketch that is
merged after the shuffle, so the cost grows with the number of groups, not
with the rows of a heavy group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators import kpis, windows
from martforge.sources.workspace import reliable_checkpoint

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(fact: DataFrame) -> DataFrame:
    """Distinct buying customers per date_key, counted exactly.

    A day often holds only about ten customers, and a
    sketch's register collisions on a handful of keys already exceed a 5%
    error; Spark's two-phase distinct count shuffles one row per (day,
    customer) - no more than the baskets - so the exact count is as cheap.
    """
    return fact.groupBy("date_key").agg(F.countDistinct("customer_key").cast("double").alias("customers"))


def approx_monthly_active_customers(fact: DataFrame, log_slots: int = 14) -> DataFrame:
    """Estimated distinct buying customers per yyyymm of date_key (valid date or not)."""
    ym = F.floor(F.col("date_key") / 100).cast("int")
    return fact.groupBy(ym.alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", log_slots)).cast("double").alias("customers")
    )


def _quantile_rows(values: DataFrame, column: str, fractions: list[float], label: str, labels: list, out: str) -> DataFrame:
    q = values.filter(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column).cast("double"), fractions, QUANTILE_ACCURACY).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(v) for v in labels]).alias("k"), F.col("_q").alias("v"))
    return q.filter(F.col("_q").isNotNull()).select(F.inline(pairs)).select(F.col("k").alias(label), F.col("v").alias(out))


def approx_basket_value_quantiles(fact: DataFrame, fractions: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of non-null basket revenue: fraction, basket_revenue."""
    fr = list(fractions)
    return _quantile_rows(kpis.order_baskets(fact), "order_revenue", fr, "fraction", [float(f) for f in fr], "basket_revenue")


def approx_spending_tier_bounds(fact: DataFrame, tiles: int = 4) -> DataFrame:
    """Spend at each boundary between equal-count tiers ordered by spend descending."""
    spend = windows.customer_spend(fact)
    bounds = list(range(1, tiles))
    # Boundary b sits at position b x n / tiles from the top, i.e. the (1 - b / tiles) quantile.
    fractions = [1 - b / tiles for b in bounds]
    rows = _quantile_rows(spend, "total_spent", fractions, "boundary", bounds, "total_spent")
    return rows.select(F.col("boundary").cast("int"), "total_spent")


def approx_top_products(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most units sold.

    Units per product are summed exactly with map-side combining (the
    product count is far below the line count), then a bounded top-n is
    taken, so the estimate has no error at all.
    """
    units = fact.groupBy("product_key").agg(F.sum("quantity").cast("double").alias("units"))
    return units.orderBy(F.col("units").desc(), F.col("product_key").asc()).limit(n)


#: Entries of a Theta sketch, as a power of two. The standard error of a union is one in 181, that of an overlap about as
#: much of the union.
THETA_BITS = 15


def category_audience_overlap(fact: DataFrame, category: DataFrame, bits: int = THETA_BITS) -> DataFrame:
    """Customers that two categories have between them, and in common, for every pair of category names.

    Columns: category_name (the first by code points), other_category,
    customers_either and customers_both. Theta sketches can be intersected, so
    one pass over the lines serves all pairs, however many customers there are.
    """
    names = category.select("category_key", "category_name").distinct()
    # Few rows for each category and customer reach the join with the names.
    bought = fact.select("category_key", "customer_key").distinct().join(names, "category_key")
    sketches = bought.groupBy("category_name").agg(F.theta_sketch_agg("customer_key", bits).alias("audience"))
    sketches = reliable_checkpoint(sketches)
    others = sketches.select(F.col("category_name").alias("other_category"), F.col("audience").alias("other"))
    # One row for each pair of categories.
    pairs = sketches.join(others, F.col("category_name") < F.col("other_category"))
    return pairs.select(
        "category_name",
        "other_category",
        F.theta_sketch_estimate(F.theta_union("audience", "other", bits)).cast("double").alias("customers_either"),
        F.theta_sketch_estimate(F.theta_intersection("audience", "other")).cast("double").alias("customers_both"),
    )
