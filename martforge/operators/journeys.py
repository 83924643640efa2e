"""How customers go on after a purchase: when they return, and what they buy next."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.sources.workspace import reliable_checkpoint

MIN_CUSTOMERS = 20
MIN_SHARE_PERCENT = 5


def time_to_second_purchase(purchase_dates: DataFrame) -> DataFrame:
    """The share of customers still without a second purchase, by days since the first (Kaplan-Meier estimate).

    ``purchase_dates`` has ``customer_key`` and ``full_date``, without
    repeats. Columns: days_after_first, at_risk, returned, waiting_share, for
    each number of days after which someone returned. Customers who haven't
    returned count among those at risk for as long as they were observed, to
    the last date of all.
    """
    in_order = Window.partitionBy("customer_key").orderBy("full_date")
    first_two = purchase_dates.withColumn("turn", F.row_number().over(in_order)).where("turn <= 2")
    customers = first_two.groupBy("customer_key").agg(
        F.min("full_date").alias("first"), F.max(F.when(F.col("turn") == 2, F.col("full_date"))).alias("second")
    )
    end = purchase_dates.agg(F.max("full_date")).scalar()
    waits = customers.groupBy(F.datediff(F.coalesce("second", end), "first").alias("days_after_first")).agg(
        F.count("*").alias("customers"), F.count("second").alias("returned")
    )
    # At most one row for each day of the calendar.
    longer = Window.orderBy(F.desc("days_after_first"))
    at_risk = waits.withColumn("at_risk", F.sum("customers").over(longer)).where("returned > 0")
    so_far = Window.orderBy("days_after_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("days_after_first", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("waiting_share"))


def frequent_purchase_sequences(fact: DataFrame, min_customers: int = MIN_CUSTOMERS, min_percent: int = MIN_SHARE_PERCENT) -> DataFrame:
    """Sequences of products that many customers buy on successive days, of any length.

    Columns: products (keys joined by ``>``), steps, customers and
    continued_pct, the share of those who followed all but the last step. A
    sequence counts if ``min_customers`` customers and ``min_percent`` of all
    follow it; other purchases may lie between.

    Products with too few buyers go first. That bounds what is left of any
    history, the guest account's included, by the calendar times the frequent
    products: at most 100 / ``min_percent`` times the mean products of a customer.
    """
    bought = reliable_checkpoint(fact.select("customer_key", "date_key", "product_key").distinct())
    everyone = bought.select("customer_key").distinct().count()
    needed = max(min_customers, -(-everyone * min_percent // 100))
    buyers = bought.select("customer_key", "product_key").distinct().groupBy("product_key").count().where(F.col("count") >= needed)
    days = bought.join(buyers, "product_key", "left_semi").groupBy("customer_key", "date_key").agg(F.collect_list("product_key").alias("items"))
    histories = days.groupBy("customer_key").agg(F.array_sort(F.collect_list(F.struct("date_key", "items"))).alias("days"))
    histories = reliable_checkpoint(histories.select(F.col("days.items").alias("sequence")))
    held, longest = histories.agg(F.count("*"), F.max(F.size("sequence"))).first()
    if held < needed:
        return fact.sparkSession.createDataFrame([], "products string, steps int, customers bigint, continued_pct double")
    # Half a customer less than needed, so that rounding can't move the threshold.
    span = PrefixSpan(minSupport=(needed - 0.5) / held, maxPatternLength=longest, sequenceCol="sequence")
    single = F.forall("sequence", lambda items: F.size(items) == 1)
    found = span.findFrequentSequentialPatterns(histories).where(single).select(F.flatten("sequence").alias("keys"), F.col("freq").alias("customers"))
    found = reliable_checkpoint(found)
    before = found.select(F.col("keys").alias("earlier"), F.col("customers").alias("followers"))
    longer = found.where(F.size("keys") > 1).withColumn("earlier", F.slice("keys", 1, F.size("keys") - 1))
    return longer.join(before, "earlier").select(
        F.array_join(F.col("keys").cast("array<string>"), ">").alias("products"),
        F.size("keys").alias("steps"),
        "customers",
        (100 * F.col("customers") / F.col("followers")).alias("continued_pct"),
    )
