"""Learned models over customer and daily histories, trained and scored with ``pyspark.ml``.

Propensity and lifetime-value forecasts are back-tested: the model is fit on
features as of an earlier cutoff, labelled with what happened in the
following horizon, and then applied to features as of the scoring cutoff.
The outcome after the scoring cutoff is never read.  All estimators are
distributed (``LogisticRegression``, ``LinearRegression``, ``KMeans``) and
seeded, so the same input gives the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import key_to_date
from martforge.functions.money import SUM_TYPE
from martforge.sources.workspace import reliable_checkpoint

SEED = 7
FEATURES = ("log_recency", "log_frequency", "log_monetary", "log_tenure", "log_recent_days", "log_recent_revenue", "log_lines")


def dated_lines(fact: DataFrame) -> DataFrame:
    """customer_key, order date and revenue of lines whose date_key is a real date."""
    return fact.select(
        "customer_key", key_to_date("date_key").alias("order_date"), F.coalesce("net_amount", F.lit(0)).cast("double").alias("rev")
    ).filter(F.col("order_date").isNotNull())


def customer_days(fact: DataFrame) -> DataFrame:
    """customer_key, order_date, rev and lines of each customer's purchase days, written out: fitting a model reads them many times."""
    days = dated_lines(fact).groupBy("customer_key", "order_date").agg(F.sum("rev").alias("rev"), F.count("*").alias("lines"))
    return reliable_checkpoint(days)


def customer_features(days: DataFrame, cutoff: dt.date, recent_days: int = 90) -> DataFrame:
    """Recency, frequency, spend, tenure and recent activity of each customer from purchase days before ``cutoff``."""
    c = F.lit(cutoff)
    before = days.filter(F.col("order_date") < c)
    recent = F.col("order_date") >= F.date_sub(c, recent_days)
    agg = before.groupBy("customer_key").agg(
        F.datediff(c, F.max("order_date")).alias("recency"),
        F.count("*").alias("frequency"),
        F.sum("rev").alias("monetary"),
        F.datediff(c, F.min("order_date")).alias("tenure"),
        F.count_if(recent).alias("recent_days"),
        F.sum(F.when(recent, F.col("rev"))).alias("recent_revenue"),
        F.sum("lines").alias("lines"),
    )

    def log1p(col):
        return F.log1p(F.greatest(F.coalesce(F.col(col).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return agg.select("customer_key", *[log1p(n[4:]).alias(n) for n in FEATURES])


def _horizon(days: DataFrame, start: dt.date, months: int) -> DataFrame:
    end = F.add_months(F.lit(start), months)
    window = days.filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < end))
    return window.groupBy("customer_key").agg(F.sum("rev").alias("future_revenue"), F.lit(1.0).alias("bought"))


def _training_set(days: DataFrame, cutoff: dt.date, months: int) -> DataFrame:
    train_cutoff = _months_before(cutoff, months)
    feats = customer_features(days, train_cutoff)
    future = _horizon(days, train_cutoff, months)
    return reliable_checkpoint(feats.join(future, "customer_key", "left").fillna({"future_revenue": 0.0, "bought": 0.0}))


def _months_before(d: dt.date, months: int) -> dt.date:
    total = d.year * 12 + d.month - 1 - months
    return dt.date(total // 12, total % 12 + 1, 1) if d.day == 1 else dt.date(total // 12, total % 12 + 1, min(d.day, 28))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="raw")


def repeat_purchase_propensity(fact: DataFrame, cutoff: dt.date, months: int = 6) -> DataFrame:
    """customer_key, propensity in [0, 1] of buying within ``months`` after ``cutoff``."""
    days = customer_days(fact)
    train = _training_set(days, cutoff, months)
    model = Pipeline(
        stages=[
            _assembler(),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="bought", regParam=0.01, maxIter=100),
        ]
    ).fit(train)
    scored = model.transform(customer_features(days, cutoff))
    return scored.select("customer_key", F.round(vector_to_array("probability")[1], 9).alias("propensity"))


def clv_forecast(fact: DataFrame, cutoff: dt.date, months: int = 6) -> DataFrame:
    """customer_key, predicted_revenue >= 0 for the ``months`` after ``cutoff``."""
    days = customer_days(fact)
    train = _training_set(days, cutoff, months).withColumn(
        "label", F.log1p(F.greatest(F.col("future_revenue"), F.lit(0.0)))
    )
    model = Pipeline(
        stages=[
            _assembler(),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    ).fit(train)
    scored = model.transform(customer_features(days, cutoff))
    return scored.select("customer_key", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_revenue"))


def customer_kmeans_segments(fact: DataFrame, k: int = 4) -> DataFrame:
    """Recency-frequency-spend segments: customer_key, segment, recency_days, frequency, monetary.

    Features are taken as of the day after the latest real order date and
    log-scaled before standardising, so the heavy guest account does not
    pull every centre towards it.
    """
    days = customer_days(fact)
    as_of = days.agg(F.date_add(F.max("order_date"), 1)).scalar()
    per = days.groupBy("customer_key").agg(
        F.datediff(as_of, F.max("order_date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        F.sum("rev").cast(SUM_TYPE).alias("monetary"),
    )
    feats = reliable_checkpoint(per).select(
        "*",
        F.log1p("recency_days").alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
        ]
    ).fit(feats)
    return model.transform(feats).select(
        "customer_key", F.col("segment").cast("int"), F.col("recency_days").cast("int"), "frequency", "monetary"
    )


def demand_forecast_daily(daily: DataFrame, months: int = 3) -> DataFrame:
    """Forecast daily revenue for ``months`` months after the last day of ``daily`` (full_date, revenue).

    A linear model of the trend, weekday and month, fit on the calendar days
    with a known revenue; the forecast rows are generated from the last history date.
    Output: full_date, forecast_revenue (never below 0).
    """
    spark = daily.sparkSession
    hist = daily.filter(F.col("full_date").isNotNull() & F.col("revenue").isNotNull()).select(
        "full_date", F.col("revenue").cast("double").alias("label")
    )
    start = hist.agg(F.min("full_date")).scalar()
    last = hist.agg(F.max("full_date")).scalar()
    days = F.sequence(F.date_add(last, 1), F.add_months(last, months))

    def with_features(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.datediff("full_date", start).cast("double").alias("trend"),
            (F.dayofweek("full_date") - 1).cast("double").alias("dow"),
            (F.month("full_date") - 1).cast("double").alias("moy"),
        )

    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["dow", "moy"], outputCols=["dow_v", "moy_v"], dropLast=True),
            VectorAssembler(inputCols=["trend", "dow_v", "moy_v"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1),
        ]
    )
    model = pipeline.fit(with_features(hist))
    future = spark.range(1).select(F.explode(days).alias("full_date"))
    return model.transform(with_features(future)).select(
        "full_date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue")
    )


#: A month with more than five times the 99th percentile of monthly units per product holds a bulk order, and so does
#: one with more than twice a product's mean.
BULK_MONTHS, BULK_SHARE = 5, 2


def month_number(day: Column) -> Column:
    """Months from year 0 to the month of ``day``."""
    return F.year(day) * 12 + F.month(day) - 1


def season_and_growth(monthly: DataFrame, cutoff: int) -> tuple[dict[int, float], float]:
    """How each calendar month (0 to 11) compares with its year's mean, and the yearly growth, over all products.

    ``monthly`` has ``month`` and ``units`` for each product and month before
    ``cutoff``; up to three years before it count, one total for each month.
    """
    usual = monthly.agg(F.percentile_approx("units", 0.99)).first()[0] or 0
    capped = F.least("units", F.lit(BULK_MONTHS * max(usual, 1)))
    totals = {row["month"]: max(float(row["units"]), 0.0) for row in monthly.where(F.col("month") >= cutoff - 48).groupBy("month").agg(F.sum(capped).alias("units")).collect()}
    last_year = cutoff - cutoff % 12
    years = [[totals.get(start + i, 0.0) for i in range(12)] for start in (last_year - 36, last_year - 24, last_year - 12)]
    years = [year for year in years if min(year) > 0]
    season = {i: sum(12 * year[i] / sum(year) for year in years) / len(years) if years else 1.0 for i in range(12)}
    now, before = (sum(totals.get(cutoff - i, 0.0) for i in span) for span in (range(1, 13), range(13, 25)))
    return season, now / before if now and before else 1.0


def product_demand_forecast(fact: DataFrame, cutoff: dt.date, months: int = 6) -> DataFrame:
    """product_key, year_month and forecast_units for the ``months`` from ``cutoff`` on.

    Most products sell too rarely to show a season of their own. All products
    share one, and one yearly growth; each has a level of its own: its mean
    monthly units in the year before ``cutoff``, without the season. Bulk
    orders count up to twice the mean. A new product's mean covers the months
    since its first sale and one month at the mean level of all.

    One row for every product with a line before ``cutoff``. All products are
    forecast in one pass; the driver holds one total for each month.
    """
    start = cutoff.year * 12 + cutoff.month - 1
    day = key_to_date("date_key")
    monthly = fact.where(day < F.lit(cutoff)).groupBy("product_key", month_number(day).alias("month")).agg(F.sum("quantity").alias("units"))
    monthly = reliable_checkpoint(monthly)
    season, growth = season_and_growth(monthly, start)

    share = F.element_at(F.array(*[F.lit(season[i]) for i in range(12)]), F.col("month") % 12 + 1)
    recent = F.when(F.col("month") >= start - 12, F.col("units") / share)
    sold = monthly.groupBy("product_key").agg(
        # At most twelve months each.
        F.collect_list(recent).alias("year"), F.greatest(F.lit(1), F.least(F.lit(12), start - F.min("month"))).alias("months")
    )
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    most = BULK_SHARE * F.greatest(total(F.col("year")) / F.col("months"), F.lit(1.0))
    levels = sold.withColumn("most", most).select("product_key", "months", total(F.transform("year", lambda x: F.least(x, F.col("most")))).alias("units"))
    mean = levels.agg(F.sum("units") / F.sum("months")).scalar()
    level = F.when(F.col("months") < 12, (F.col("units") + mean) / (F.col("months") + 1)).otherwise(F.col("units") / 12)
    # From the middle of the year before to the middle of the forecast.
    later = growth ** ((6 + months / 2) / 12)
    ahead = [((start + i) // 12 * 100 + (start + i) % 12 + 1, season[(start + i) % 12] * later) for i in range(months)]
    rows = F.array(*[F.struct(F.lit(key).alias("year_month"), F.lit(factor).alias("factor")) for key, factor in ahead])
    return levels.select("product_key", level.alias("level"), F.inline(rows)).select(
        "product_key", "year_month", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast_units")
    )
