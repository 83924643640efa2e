"""Trend, cohort and profile analyses over the current order lines.

As in the KPI marts, lines are reduced to (customer, day) or (key, day)
aggregates before any join with a dimension, and windows partition by
customer only over those per-day rows, so a heavy customer contributes at
most one row per calendar day to any window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.money import PCT_TYPE, SUM_TYPE, pct, pct_of_count
from martforge.operators import kpis, windows
from martforge.schema import Star
from martforge.sources.workspace import reliable_checkpoint


def _calendar_days(star: Star) -> DataFrame:
    """(customer_key, date_key, revenue) of lines whose date is in the calendar, with its year, quarter, month."""
    days = star.fact.groupBy("customer_key", "date_key").agg(F.sum("net_amount").alias("rev"))
    return days.join(star.date.select("date_key", "year", "quarter", "month"), "date_key")


def repeat_rate_by_quarter(star: Star) -> DataFrame:
    """Per (year, quarter): buying customers, those buying on more than one day in it, their share."""
    days = _calendar_days(star)
    per_customer = days.groupBy("year", "quarter", "customer_key").agg(F.count("*").alias("_days"))
    return per_customer.groupBy("year", "quarter").agg(
        F.count("*").alias("total_customers"),
        F.count_if(F.col("_days") > 1).alias("repeat_customers"),
    ).select(
        "year",
        "quarter",
        "total_customers",
        "repeat_customers",
        pct_of_count("repeat_customers", "total_customers").alias("repeat_purchase_rate_pct"),
    )


def new_vs_returning_revenue(star: Star) -> DataFrame:
    """Per (year, month): customers and revenue of first-day purchases versus returning purchases."""
    days = _calendar_days(star)
    first = F.min("date_key").over(Window.partitionBy("customer_key"))
    tagged = days.withColumn("_new", F.col("date_key") == first)
    is_new, is_ret = F.col("_new"), ~F.col("_new")
    return tagged.groupBy("year", "month").agg(
        F.countDistinct(F.when(is_new, F.col("customer_key"))).alias("new_customers"),
        F.countDistinct(F.when(is_ret, F.col("customer_key"))).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("rev"))).cast(SUM_TYPE).alias("new_revenue"),
        F.sum(F.when(is_ret, F.col("rev"))).cast(SUM_TYPE).alias("returning_revenue"),
    )


def customer_segment_revenue(star: Star) -> DataFrame:
    """Per (region, customer_segment): buying customers, lines and revenue; unknown customers form NULL groups."""
    per_customer = star.fact.groupBy("customer_key").agg(
        F.count("*").alias("_lines"), F.sum("net_amount").alias("_rev")
    )
    joined = per_customer.join(star.customer.select("customer_key", "region", "customer_segment"), "customer_key", "left")
    return joined.groupBy("region", "customer_segment").agg(
        F.countDistinct("customer_key").alias("customers"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_rev").cast(SUM_TYPE).alias("revenue"),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Monthly retention of cohorts formed by each customer's first purchase month."""
    days = _calendar_days(star)
    months = days.select("customer_key", (F.col("year") * 12 + F.col("month") - 1).alias("_ym")).distinct()
    cohort = months.withColumn("_cohort", F.min("_ym").over(Window.partitionBy("customer_key")))
    active = cohort.groupBy("_cohort", (F.col("_ym") - F.col("_cohort")).alias("month_offset")).agg(
        F.count("*").alias("active_customers")
    )
    sizes = active.filter(F.col("month_offset") == 0).select("_cohort", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "_cohort").select(
        (F.floor(F.col("_cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("month_offset").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        pct_of_count("active_customers", "cohort_size").alias("retention_pct"),
    )


def payment_shipping_mix(star: Star) -> DataFrame:
    """Per (payment_method, shipping_type): lines, revenue and share of all revenue."""
    pairs = star.fact.groupBy("payment_key", "shipping_key").agg(
        F.count("*").alias("_lines"), F.sum("net_amount").alias("_rev")
    )
    named = (
        pairs.join(star.payment.select("payment_key", "payment_method"), "payment_key", "left")
        .join(star.shipping.select("shipping_key", "shipping_type"), "shipping_key", "left")
        .groupBy("payment_method", "shipping_type")
        .agg(F.sum("_lines").cast("bigint").alias("lines"), F.sum("_rev").cast(SUM_TYPE).alias("revenue"))
    )
    total = pairs.agg(F.sum("_rev")).scalar()
    return named.select("payment_method", "shipping_type", "lines", "revenue", pct("revenue", total).alias("revenue_share_pct"))


def revenue_rollup(star: Star) -> DataFrame:
    """Revenue and profit by month with quarter, year and grand subtotals (ROLLUP)."""
    daily = star.fact.groupBy("date_key").agg(F.sum("net_amount").alias("_rev"), F.sum("profit_amount").alias("_prof"))
    cal = daily.join(star.date.select("date_key", "year", "quarter", "month"), "date_key")
    rolled = cal.rollup("year", "quarter", "month").agg(
        F.sum("_rev").cast(SUM_TYPE).alias("revenue"),
        F.sum("_prof").cast(SUM_TYPE).alias("profit"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter").when(F.col("_gid") == 3, "year").otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "revenue", "profit")


def monthly_category_growth(star: Star) -> DataFrame:
    """Month-over-month revenue growth per category name (previous month with lines)."""
    sums = star.fact.groupBy("date_key", "category_key").agg(F.sum("net_amount").alias("_rev"))
    monthly = (
        sums.join(star.date.select("date_key", "year", "month"), "date_key")
        .join(star.category.select("category_key", "category_name"), "category_key")
        .groupBy("category_name", "year", "month")
        .agg(F.sum("_rev").cast(SUM_TYPE).alias("curr_rev"))
    )
    w = Window.partitionBy("category_name").orderBy("year", "month")
    prev = F.lag("curr_rev").over(w).cast(SUM_TYPE)
    return monthly.withColumn("prev_rev", prev).select(
        "category_name",
        "year",
        "month",
        "curr_rev",
        "prev_rev",
        pct(F.col("curr_rev") - F.col("prev_rev"), "prev_rev").alias("mom_growth_pct"),
    )


def customer_360(star: Star) -> DataFrame:
    """One profile per buying customer: value, orders, first and last purchase, rhythm, tier.

    All parts read the customers' sums per day, which are checkpointed once.
    """
    fact = reliable_checkpoint(star.fact.groupBy("customer_key", "date_key").agg(F.sum("net_amount").alias("net_amount")))
    star = star.with_fact(fact)
    base = fact.groupBy("customer_key").agg(
        F.round(F.sum("net_amount"), 2).cast(SUM_TYPE).alias("clv"),
        F.countDistinct("date_key").alias("total_orders"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )
    rhythm = windows.purchase_intervals(star).groupBy("customer_key").agg(
        F.avg("days_since_last_purchase").cast("double").alias("avg_days_between")
    )
    tiers = windows.spending_quartiles(fact).select("customer_key", "spending_quartile")
    return (
        base.join(star.customer.select("customer_key", "customer_id"), "customer_key", "left")
        .join(rhythm, "customer_key", "left")
        .join(tiers, "customer_key", "left")
        .select(
            "customer_key",
            "customer_id",
            "clv",
            "total_orders",
            "first_date_key",
            "last_date_key",
            "avg_days_between",
            "spending_quartile",
        )
    )


def product_360(star: Star) -> DataFrame:
    """One profile per catalogue product: revenue, units, margin, main category, last sale."""
    from martforge.operators.recommend import product_metrics

    m = product_metrics(star)
    return m.select(
        "product_key",
        "product_name",
        "item_cat",
        F.col("_revenue").alias("total_revenue"),
        "total_sold",
        F.col("_margin_exact").cast("double").alias("avg_margin"),
        "last_sold_date",
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Baskets by their number of lines: basket_lines, baskets, units, revenue, share of baskets.

    Bulk guest orders show up as the long tail of large baskets.  Lines are
    summed per basket (map-side), then baskets per size.
    """
    baskets = fact.groupBy("customer_key", "date_key").agg(
        F.count("*").alias("basket_lines"), F.sum("quantity").alias("_units"), F.sum("net_amount").alias("_rev")
    )
    sizes = reliable_checkpoint(
        baskets.groupBy("basket_lines").agg(
            F.count("*").alias("baskets"),
            F.sum("_units").cast("bigint").alias("units"),
            F.sum("_rev").cast(SUM_TYPE).alias("revenue"),
        )
    )
    total = sizes.agg(F.sum("baskets")).scalar()
    return sizes.select("basket_lines", "baskets", "units", "revenue", pct_of_count("baskets", total).alias("basket_share_pct"))


def revenue_growth_drivers(star: Star) -> DataFrame:
    """Each month's change in revenue, split into volume, prices, and products that are new or gone.

    Columns: year, month, revenue, revenue_change, volume_effect,
    price_effect and range_effect. A month is compared with the latest
    earlier one that has lines. Products with units in both months are
    compared at the earlier revenue per unit; the revenue of all others is
    the range effect. The effects add up to the change, which is NULL in the
    first month.

    A product's month is also the base of the month that follows, so both
    sides of the comparison come from one sum per product and month.
    """
    lines = star.fact.where("net_amount is not null").join(star.date.select("date_key", "year", "month"), "date_key")
    sums = lines.groupBy("product_key", "year", "month").agg(F.sum("quantity").alias("units"), F.sum("net_amount").alias("revenue"))
    sums = reliable_checkpoint(sums)
    # At most one row for each month of the calendar.
    months = sums.select("year", "month").distinct()
    following = F.lead(F.struct("year", "month")).over(Window.orderBy("year", "month"))
    later = months.withColumn("next", following).where("next is not null")
    none = [F.lit(None).cast("bigint").alias("u0"), F.lit(None).cast(SUM_TYPE).alias("r0")]
    now = sums.select("product_key", "year", "month", F.col("units").alias("u1"), F.col("revenue").alias("r1"), *none)
    base = sums.join(F.broadcast(later), ["year", "month"]).select(
        "product_key", "next.year", "next.month", F.lit(None).cast("bigint").alias("u1"), F.lit(None).cast(SUM_TYPE).alias("r1"), F.col("units").alias("u0"), F.col("revenue").alias("r0")
    )
    u1, r1, u0, r0 = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("u1", "r1", "u0", "r0"))
    both = now.unionByName(base).groupBy("year", "month", "product_key").agg(u1, r1, u0, r0)
    comparable = (F.col("u0") > 0) & (F.col("u1") > 0)
    price = F.col("r0").cast("double") / F.col("u0")
    volume = F.sum(F.when(comparable, (F.col("u1") - F.col("u0")) * price))
    prices = F.sum(F.when(comparable, F.col("r1").cast("double") - F.col("u1") * price))
    totals = both.groupBy("year", "month").agg(
        F.sum("r1").alias("revenue"),
        F.sum(F.col("r1") - F.col("r0")).alias("change"),
        F.coalesce(volume, F.lit(0.0)).alias("volume"),
        F.coalesce(prices, F.lit(0.0)).alias("price"),
        F.coalesce(F.sum(F.when(~comparable, F.col("r1") - F.col("r0"))), F.lit(0)).alias("range"),
    )
    first = F.struct("year", "month") == F.min(F.struct("year", "month")).over(Window.partitionBy())
    later_only = lambda column: F.when(~F.col("first"), column)
    shown = lambda name: F.when(F.abs(name) < 0.001, F.lit(0.0)).otherwise(F.col(name))
    return totals.withColumn("first", first).select(
        "year",
        "month",
        F.col("revenue").cast(SUM_TYPE).alias("revenue"),
        later_only(F.col("change")).cast(SUM_TYPE).alias("revenue_change"),
        later_only(shown("volume")).alias("volume_effect"),
        later_only(shown("price")).alias("price_effect"),
        later_only(F.col("range")).cast(SUM_TYPE).alias("range_effect"),
    )
