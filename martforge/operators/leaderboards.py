"""Chart-ready frames for the dashboard: top customers, category leaderboard, growth series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators import kpis, windows
from martforge.schema import Star

LEADERBOARD_METRICS = ("total_revenue", "total_profit", "profit_margin_pct")


def top_customers(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-CLV customers (NULL last, ties by key) with a display label.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once
    (``TakeOrderedAndProject``), never a full sort.
    """
    clv = kpis.customer_clv(fact)
    top = clv.orderBy(F.col("clv").desc_nulls_last(), F.col("customer_key").asc()).limit(n)
    return top.select(
        "customer_key",
        "clv",
        "total_orders",
        F.concat(F.lit("Customer "), F.col("customer_key").cast("string")).alias("customer_label"),
    )


def category_leaderboard(star: Star, metric: str = "total_revenue") -> DataFrame:
    """Category names ordered by ``metric`` descending (NULL last), ties by name (NULL name last)."""
    if metric not in LEADERBOARD_METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {', '.join(LEADERBOARD_METRICS)}")
    cats = kpis.category_kpis(star)
    # Category names are bounded by the category dimension, so one ordered window is small.
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("category_name").asc_nulls_last())
    return cats.select(
        F.row_number().over(w).cast("int").alias("sort_order"),
        "category_name",
        F.col(metric).cast("decimal(25,2)").alias("metric_value"),
    )


def growth_series(star: Star) -> DataFrame:
    """Calendar months with growth and a 'Month YYYY' label."""
    g = windows.monthly_growth(star).filter(F.col("year").isNotNull())
    return g.select(
        "year",
        "month",
        F.concat_ws(" ", F.rtrim("month_name"), F.col("year").cast("string")).alias("period"),
        "mom_growth_pct",
    )
