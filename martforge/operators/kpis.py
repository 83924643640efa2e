"""Business KPIs: totals, margin, baskets, AOV, repeat purchases, CLV and the marts.

Revenue is ``net_amount`` and profit is ``profit_amount`` throughout.  An
order ("basket") is all lines of one customer on one day; the data has no
order id.  Every function takes frames of *current* lines (see
``martforge.functions.versions.current_lines``) and returns a lazy frame.

Aggregations that end in a dimension attribute are pre-aggregated on the
fact's key first and joined afterwards, so the join sees one row per key
instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.money import PCT_TYPE, SUM_TYPE, mean2, pct, pct_of_count, round2
from martforge.operators.joins import product_by_key
from martforge.schema import Star




def revenue_profit_totals(fact: DataFrame) -> DataFrame:
    """One row: total_revenue, total_profit; 0 when there is no value."""
    return fact.agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(SUM_TYPE).alias("total_revenue"),
        F.coalesce(F.sum("profit_amount"), F.lit(0)).cast(SUM_TYPE).alias("total_profit"),
    )


def _margin_or_zero(profit: str, revenue: str):
    return F.when(F.col(revenue) > 0, pct(profit, revenue)).otherwise(F.lit(0)).cast(PCT_TYPE)


def profit_margin(fact: DataFrame) -> DataFrame:
    """One row: profit_margin_pct = 100 x profit / revenue; 0 unless revenue > 0."""
    return revenue_profit_totals(fact).select(
        _margin_or_zero("total_profit", "total_revenue").alias("profit_margin_pct")
    )


def order_baskets(fact: DataFrame) -> DataFrame:
    """Revenue per customer-day basket: customer_key, date_key, order_revenue."""
    return fact.groupBy("customer_key", "date_key").agg(
        F.sum("net_amount").cast(SUM_TYPE).alias("order_revenue")
    )


def average_order_value(fact: DataFrame) -> DataFrame:
    """One row: aov = mean non-null basket revenue to cents, 0 without baskets."""
    return order_baskets(fact).agg(
        F.coalesce(mean2(F.sum("order_revenue"), F.count("order_revenue")), F.lit(0)).cast(SUM_TYPE).alias("aov")
    )


def customer_purchase_days(fact: DataFrame) -> DataFrame:
    """Distinct purchase days per buying customer: customer_key, purchase_days."""
    return fact.groupBy("customer_key").agg(F.countDistinct("date_key").alias("purchase_days"))


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """One row: total_customers, repeat_customers (more than one day) and their share."""
    return customer_purchase_days(fact).agg(
        F.count("*").alias("total_customers"),
        F.count_if(F.col("purchase_days") > 1).alias("repeat_customers"),
    ).select(
        "total_customers",
        "repeat_customers",
        F.coalesce(pct_of_count("repeat_customers", "total_customers"), F.lit(0))
        .cast(PCT_TYPE)
        .alias("repeat_purchase_rate_pct"),
    )


def overall_kpis(fact: DataFrame) -> DataFrame:
    """The one-row headline mart in a single pass over the lines.

    Lines are summed to baskets, baskets to customers and customers to one
    row, so revenue, profit, AOV and the repeat rate come from one scan and
    three partial aggregations rather than one job each.
    """
    baskets = fact.groupBy("customer_key", "date_key").agg(
        F.sum("net_amount").alias("rev"), F.sum("profit_amount").alias("prof")
    )
    customers = baskets.groupBy("customer_key").agg(
        F.count("*").alias("days"),
        F.sum("rev").alias("rev"),
        F.sum("prof").alias("prof"),
        F.count("rev").alias("baskets"),
    )
    totals = customers.agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast(SUM_TYPE).alias("total_revenue"),
        F.coalesce(F.sum("prof"), F.lit(0)).cast(SUM_TYPE).alias("gross_profit"),
        F.sum("baskets").alias("baskets"),
        F.count("*").alias("customers"),
        F.count_if(F.col("days") > 1).alias("repeaters"),
    )
    return totals.select(
        "total_revenue",
        "gross_profit",
        _margin_or_zero("gross_profit", "total_revenue").alias("profit_margin_pct"),
        F.coalesce(mean2("total_revenue", "baskets"), F.lit(0)).cast(SUM_TYPE).alias("aov"),
        F.coalesce(pct_of_count("repeaters", "customers"), F.lit(0)).cast(PCT_TYPE).alias("repeat_purchase_rate_pct"),
    )


def customer_clv(fact: DataFrame) -> DataFrame:
    """Historical lifetime value per customer: customer_key, clv, total_orders (purchase days)."""
    return fact.groupBy("customer_key").agg(
        round2(F.sum("net_amount")).alias("clv"),
        F.countDistinct("date_key").alias("total_orders"),
    )


def _by_date(fact: DataFrame, *measures: str) -> DataFrame:
    return fact.groupBy("date_key").agg(*[F.sum(m).alias(m) for m in measures])


def daily_revenue(star: Star) -> DataFrame:
    """Revenue per calendar date with sales; lines without a calendar row form a NULL date."""
    daily = _by_date(star.fact, "net_amount").join(star.date.select("date_key", "full_date"), "date_key", "left")
    return daily.groupBy("full_date").agg(round2(F.sum("net_amount")).alias("daily_revenue"))


def monthly_revenue(star: Star) -> DataFrame:
    """Revenue per calendar month with sales: year, month, month_name, curr_rev."""
    daily = _by_date(star.fact, "net_amount").join(
        star.date.select("date_key", "year", "month", "month_name"), "date_key", "left"
    )
    return daily.groupBy("year", "month", "month_name").agg(F.sum("net_amount").cast(SUM_TYPE).alias("curr_rev"))


def _by_category(fact: DataFrame, category: DataFrame, how: str) -> DataFrame:
    sums = fact.groupBy("category_key").agg(
        F.sum("net_amount").alias("rev"), F.sum("profit_amount").alias("prof")
    )
    return sums.join(category.select("category_key", "category_name"), "category_key", how).groupBy(
        "category_name"
    ).agg(F.sum("rev").cast(SUM_TYPE).alias("rev"), F.sum("prof").cast(SUM_TYPE).alias("prof"))


def category_kpis(star: Star) -> DataFrame:
    """Revenue, profit and margin per category name (unknown keys form a NULL name)."""
    return _by_category(star.fact, star.category, "left").select(
        "category_name",
        round2("rev").alias("total_revenue"),
        round2("prof").alias("total_profit"),
        pct("prof", "rev").alias("profit_margin_pct"),
    )


def product_revenue(star: Star) -> DataFrame:
    """Revenue per (category_name, product_name) over lines that find both rows."""
    sums = star.fact.groupBy("product_key", "category_key").agg(F.sum("net_amount").alias("rev"))
    return (
        sums.join(product_by_key(star.product).select("product_key", "product_name"), "product_key")
        .join(star.category.select("category_key", "category_name"), "category_key")
        .groupBy("category_name", "product_name")
        .agg(F.sum("rev").cast(SUM_TYPE).alias("total_revenue"))
    )


def customer_purchase_dates(star: Star) -> DataFrame:
    """Distinct (customer_key, full_date) of lines with a known customer and date."""
    pairs = star.fact.select("customer_key", "date_key").distinct()
    return (
        pairs.join(star.customer.select("customer_key"), "customer_key", "left_semi")
        .join(star.date.select("date_key", "full_date"), "date_key")
        .select("customer_key", "full_date")
    )
