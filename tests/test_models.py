"""The forecasts on held-out periods, and laws of the customer segments."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from martforge.operators import kpis, models
from martforge.sources.star import load_star


def test_forecast_beats_the_mean_on_a_held_out_quarter(spark, sf001):
    daily = kpis.daily_revenue(load_star(spark, sf001)).select("full_date", F.col("daily_revenue").alias("revenue"))
    rows = [r for r in daily.collect() if r.full_date and r.revenue is not None]
    cut = dt.date(2024, 9, 30)
    known = [float(r.revenue) for r in rows if r.full_date <= cut]
    held_out = {r.full_date: float(r.revenue) for r in rows if r.full_date > cut}
    forecast = {r[0]: r[1] for r in models.demand_forecast_daily(daily.filter(F.col("full_date") <= F.lit(cut))).collect()}
    assert min(forecast) == dt.date(2024, 10, 1)
    assert min(forecast.values()) >= 0
    days = sorted(forecast.keys() & held_out.keys())
    assert len(days) > 80
    mean = sum(known) / len(known)
    assert sum(abs(forecast[d] - held_out[d]) for d in days) < sum(abs(mean - held_out[d]) for d in days)


def test_segments_cover_every_buyer_once_and_agree_on_reruns(spark, sf0001):
    fact = load_star(spark, sf0001).fact
    first = models.customer_kmeans_segments(fact, k=3).collect()
    buyers = {r[0] for r in models.dated_lines(fact).select("customer_key").distinct().collect()}
    assert len(first) == len(buyers)
    assert {r.customer_key for r in first} == buyers
    assert {r.segment for r in first} == {0, 1, 2}
    again = {r.customer_key: r.segment for r in models.customer_kmeans_segments(fact, k=3).collect()}
    assert again == {r.customer_key: r.segment for r in first}


def _future_revenue(fact, cutoff, end):
    """What each customer spent from ``cutoff`` up to ``end``."""
    lines = models.dated_lines(fact).filter((F.col("order_date") >= F.lit(cutoff)) & (F.col("order_date") < F.lit(end)))
    return {r[0]: r[1] for r in lines.groupBy("customer_key").agg(F.sum("rev")).collect()}


def test_customer_scores_foretell_the_next_half_year(spark, sf001):
    fact, cutoff = load_star(spark, sf001).fact, dt.date(2024, 7, 1)
    future = _future_revenue(fact, cutoff, dt.date(2025, 1, 1))
    chances = {r[0]: r[1] for r in models.repeat_purchase_propensity(fact, cutoff).collect()}
    assert all(0 <= p <= 1 for p in chances.values())
    ranks = pd.Series(chances).rank()
    bought = ranks.index.isin(list(future))
    n, total = bought.sum(), len(ranks)
    assert (ranks[bought].sum() - n * (n + 1) / 2) / (n * (total - n)) > 0.75  # area under the ROC curve

    spend = pd.Series({r[0]: r[1] for r in models.clv_forecast(fact, cutoff).collect()})
    assert spend.min() >= 0
    actual = pd.Series({c: future.get(c, 0.0) for c in spend.index})
    assert spend.rank().corr(actual.rank()) > 0.5
