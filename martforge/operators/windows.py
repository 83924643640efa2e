"""Window analyses: running totals, basket labels, sequences, ranks, growth and tiers.

Windows are partitioned so that no task receives an unbounded group:

* per-customer windows run on (customer, day) aggregates, so a customer's
  partition holds at most one row per calendar day however many lines the
  customer has (the guest account holds about a tenth of all lines);
* global windows run only on days, months or category names, whose counts
  are fixed by the calendar and the category dimension;
* orders over customers or products use the parallel row numbers of
  ``martforge.functions.rownum``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.money import PCT_TYPE, SUM_TYPE, pct, round2
from martforge.functions.rownum import ntile, rank_within
from martforge.operators import kpis
from martforge.operators.joins import keep_known
from martforge.schema import Star

_RUNNING = Window.unboundedPreceding


def _daily(star: Star, *measures: str) -> DataFrame:
    """Per full_date sums over lines whose date_key is in the calendar."""
    sums = star.fact.groupBy("date_key").agg(*[F.sum(m).alias(m) for m in measures])
    return sums.join(star.date.select("date_key", "full_date"), "date_key")


def running_revenue_profit(star: Star) -> DataFrame:
    """Daily revenue and profit with running totals in date order."""
    w = Window.orderBy("full_date").rowsBetween(_RUNNING, Window.currentRow)
    d = _daily(star, "net_amount", "profit_amount")
    return d.select(
        "full_date",
        F.col("net_amount").cast(SUM_TYPE).alias("daily_revenue"),
        F.sum("net_amount").over(w).cast(SUM_TYPE).alias("running_total_revenue"),
        F.col("profit_amount").cast(SUM_TYPE).alias("daily_profit"),
        F.sum("profit_amount").over(w).cast(SUM_TYPE).alias("running_total_profit"),
    )


def basket_vs_aov(fact: DataFrame) -> DataFrame:
    """Label every basket 'Above Average' or 'Below Average' against the overall AOV.

    The mean is a scalar subquery (computed once, shipped as a constant), so
    no window over all baskets is needed.  The comparison uses the exact
    mean: revenue x count > sum, in decimals.
    """
    baskets = kpis.order_baskets(fact)
    stats = baskets.agg(F.sum("order_revenue").alias("s"), F.count("order_revenue").alias("n"))
    total = stats.select("s").scalar()
    count = stats.select("n").scalar()
    above = (F.col("order_revenue") * count.cast("decimal(20,0)")) > total
    return baskets.select(
        "customer_key",
        "date_key",
        "order_revenue",
        F.round(F.try_divide(total, F.when(count > 0, count.cast("decimal(20,0)"))), 2).cast(SUM_TYPE).alias("historical_aov"),
        F.when(above, F.lit("Above Average")).otherwise(F.lit("Below Average")).alias("aov_performance"),
    )


def running_clv(star: Star) -> DataFrame:
    """Running lifetime spend on every line; same-day lines share the end-of-day total.

    Lines are first summed per (customer, day); the running sum runs over
    those days and is joined back on (customer_key, date_key), which spreads
    a heavy customer's lines over its days.
    """
    lines = keep_known(star.fact, star, "date_key", "customer_key")
    days = lines.groupBy("customer_key", "date_key").agg(F.sum("net_amount").alias("day_rev"))
    w = Window.partitionBy("customer_key").orderBy("date_key").rowsBetween(_RUNNING, Window.currentRow)
    running = days.select("customer_key", "date_key", F.sum("day_rev").over(w).alias("clv"))
    return (
        lines.select("order_line_key", "customer_key", "date_key", "net_amount")
        .join(running, ["customer_key", "date_key"])
        .join(star.customer.select("customer_key", "customer_id"), "customer_key")
        .join(star.date.select("date_key", "full_date"), "date_key")
        .select(
            "order_line_key",
            "customer_id",
            "full_date",
            F.col("net_amount").alias("transaction_amount"),
            F.col("clv").cast(SUM_TYPE).alias("current_lifetime_value"),
        )
    )


def purchase_sequence(fact: DataFrame) -> DataFrame:
    """Number each line by its customer's nth distinct purchase day (dense, from 1)."""
    days = fact.select("customer_key", "date_key").distinct()
    w = Window.partitionBy("customer_key").orderBy("date_key")
    seq = days.withColumn("purchase_sequence", F.row_number().over(w).cast("int"))
    return fact.select("order_line_key", "customer_key", "date_key").join(seq, ["customer_key", "date_key"]).select(
        "order_line_key", "customer_key", "date_key", "purchase_sequence"
    )


def category_margin_rank(star: Star) -> DataFrame:
    """Category names ranked by unrounded margin, highest first; NULL margins last, sharing a rank."""
    cats = kpis._by_category(star.fact, star.category, "inner")
    ratio = F.try_divide("prof", F.when(F.col("rev") != 0, F.col("rev")))
    w = Window.orderBy(F.col("_ratio").desc_nulls_last())
    return cats.withColumn("_ratio", ratio).select(
        "category_name",
        round2("rev").alias("total_revenue"),
        round2("prof").alias("total_profit"),
        pct("prof", "rev").alias("profit_margin_pct"),
        F.rank().over(w).cast("int").alias("margin_rank"),
    )


def monthly_growth(star: Star) -> DataFrame:
    """Month-over-month growth; the NULL-calendar row stands apart with NULL growth."""
    months = kpis.monthly_revenue(star)
    w = Window.partitionBy(F.col("year").isNull()).orderBy("year", "month")
    prev = F.when(F.col("year").isNotNull(), F.lag("curr_rev").over(w))
    return months.withColumn("prev_rev", prev.cast(SUM_TYPE)).select(
        "year",
        "month",
        "month_name",
        "curr_rev",
        "prev_rev",
        pct(F.col("curr_rev") - F.col("prev_rev"), "prev_rev").alias("mom_growth_pct"),
    )


def revenue_moving_average(star: Star, rows: int = 3) -> DataFrame:
    """Daily revenue, cumulative revenue and the mean of the last ``rows`` date rows."""
    d = _daily(star, "net_amount")
    w_cum = Window.orderBy("full_date").rowsBetween(_RUNNING, Window.currentRow)
    w_avg = Window.orderBy("full_date").rowsBetween(-(rows - 1), Window.currentRow)
    return d.select(
        "full_date",
        F.col("net_amount").cast(SUM_TYPE).alias("daily_revenue"),
        F.sum("net_amount").over(w_cum).cast(SUM_TYPE).alias("cumulative_revenue"),
        F.try_divide(F.sum("net_amount").over(w_avg).cast("double"), F.count("net_amount").over(w_avg)).alias("moving_avg_3day"),
    )


def product_rank_in_category(star: Star) -> DataFrame:
    """Product names ranked by revenue within their category name (ties share, gaps follow)."""
    revenue = kpis.product_revenue(star)
    return rank_within(revenue, ["category_name"], "total_revenue", "product_rank", ["product_name"]).select(
        "category_name", "product_name", "total_revenue", "product_rank"
    )


def product_contribution(star: Star) -> DataFrame:
    """Each product name's share of its category's revenue, with its rank."""
    ranked = product_rank_in_category(star)
    # One row per category name: bounded by the category dimension.
    totals = ranked.groupBy("category_name").agg(F.sum("total_revenue").alias("_cat_rev"))
    return ranked.join(F.broadcast(totals), "category_name").select(
        "category_name",
        "product_name",
        "total_revenue",
        "product_rank",
        pct("total_revenue", "_cat_rev").alias("contribution_pct"),
    )


def purchase_intervals(star: Star) -> DataFrame:
    """Days between consecutive purchase dates of each known customer."""
    dates = kpis.customer_purchase_dates(star)
    w = Window.partitionBy("customer_key").orderBy("full_date")
    prev = F.lag("full_date").over(w)
    return dates.select(
        "customer_key",
        "full_date",
        prev.alias("previous_purchase_date"),
        F.datediff("full_date", prev).cast("int").alias("days_since_last_purchase"),
    )


def customer_spend(fact: DataFrame) -> DataFrame:
    """customer_key, total_spent (NULL when all amounts are NULL)."""
    return fact.groupBy("customer_key").agg(F.sum("net_amount").cast(SUM_TYPE).alias("total_spent"))


def spending_quartiles(fact: DataFrame, tiles: int = 4) -> DataFrame:
    """Equal-count spending tiers, 1 the top spenders; ties broken by customer_key."""
    spend = customer_spend(fact)
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_key").asc()]
    return ntile(spend, order, tiles, "spending_quartile").select("customer_key", "total_spent", "spending_quartile")
