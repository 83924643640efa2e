"""The factor model's search against scoring everything, and the backtest against sets of customers."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from martforge.operators.models import product_demand_forecast
from martforge.operators.recommend import recommend_for_anchors, recommendation_backtest
from martforge.plans import reports
from martforge.sources.star import load_star


def test_backtest_equals_sets_of_customers(spark, sf0001):
    cutoff, star = 20240701, load_star(spark, sf0001)
    before, after = {}, {}
    for customer, day, product in star.fact.select("customer_key", "date_key", "product_key").collect():
        (before if day < cutoff else after).setdefault(product, set()).add(customer)
    everyone = set().union(*before.values())
    share = lambda part, whole: None if not whole else 100 * len(part) / len(whole)
    want = {}
    for row in recommend_for_anchors(star.with_fact(star.fact.where(F.col("date_key") < cutoff)), reports.RECENT_SINCE, 4).collect():
        had, later = before.get(row["product_key"], set()), after.get(row["product_key"], set())
        prospects, others = before.get(row["anchor_key"], set()) - had, everyone - had
        want[row["anchor_key"], row["rec_rank"]] = (row["product_key"], len(prospects), len(prospects & later), share(prospects & later, prospects), share(others & later, others))
    rows = reports.recommendation_backtest(spark, sf0001).collect()
    assert len(rows) == len(want)
    for row in rows:
        expected = want[row["anchor_key"], row["rec_rank"]]
        assert (row["product_key"], row["prospects"], row["converted"]) == expected[:3]
        for found, share_of in zip((row["conversion_pct"], row["baseline_pct"]), expected[3:]):
            assert (found is None) == (share_of is None) and (found is None or abs(float(found) - share_of) <= 0.005001)


def test_backtest_with_lines_that_lack_customer_or_day(spark, sf0001):
    cutoff, star = 20240701, load_star(spark, sf0001)
    fact = star.fact.withColumns({
        "customer_key": F.when(F.col("customer_key") % 5 != 0, F.col("customer_key")),
        "date_key": F.when(F.col("order_line_key") % 7 != 0, F.col("date_key")),
    })
    before, after = {}, {}
    for customer, day, product in fact.where("date_key is not null").select("customer_key", "date_key", "product_key").collect():
        (before if day < cutoff else after).setdefault(product, set()).add(customer)
    # Lines without a customer count as one customer in all, who is nobody's buyer.
    everyone = len(set().union(*before.values()))
    known = set().union(*before.values()) - {None}
    rows = recommendation_backtest(star.with_fact(fact), cutoff, reports.RECENT_SINCE).collect()
    assert None in before[rows[0]["product_key"]] and len(rows) > 4
    for row in rows:
        had, later = before.get(row["product_key"], set()) - {None}, after.get(row["product_key"], set()) & known
        prospects = before.get(row["anchor_key"], set()) - {None} - had
        assert (row["prospects"], row["converted"]) == (len(prospects), len(prospects & later))
        assert abs(float(row["baseline_pct"]) - 100 * len(later - had) / (everyone - len(had))) <= 0.005001


def test_forecast_beats_last_year(spark, sf001):
    fact = load_star(spark, sf001).fact
    cutoff = dt.date(2024, 7, 1)
    forecast = {(r["product_key"], r["year_month"]): r["forecast_units"] for r in product_demand_forecast(fact, cutoff).collect()}
    units = {}
    for product, day, quantity in fact.select("product_key", "date_key", "quantity").collect():
        if day % 10_000 != 229 or day // 10_000 % 4 == 0:
            units[product, day // 100] = units.get((product, day // 100), 0) + quantity
    error = sum(abs(value - units.get(key, 0)) for key, value in forecast.items())
    last_year = sum(abs(units.get((product, month - 100), 0) - units.get((product, month), 0)) for product, month in forecast)
    assert error <= 0.65 * last_year
    assert {month for _, month in forecast} == set(range(202407, 202413))
    assert {p for p, _ in forecast} == {p for p, month in units if 202101 <= month < 202407} and min(forecast.values()) >= 0
    # What happens after the cutoff changes nothing.
    past = product_demand_forecast(fact.where("date_key < 20240701"), cutoff).collect()
    assert {(r["product_key"], r["year_month"]): r["forecast_units"] for r in past} == forecast
