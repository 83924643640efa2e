"""Restated revenue: its last state, and lines that move between months."""

import datetime as dt
from decimal import Decimal

from martforge.operators.restatement import revenue_restatement
from martforge.plans import reports


def test_last_state_is_the_monthly_revenue(spark, sf0001):
    states = reports.revenue_restatement(spark, sf0001).collect()
    last = max(row["as_of_month"] for row in states)
    current = {(row["year"], row["month"]): row["curr_rev"] or 0 for row in reports.monthly_revenue(spark, sf0001).collect() if row["year"]}
    assert {(row["year"], row["month"]): row["revenue"] for row in states if row["as_of_month"] == last and row["revenue"]} == {k: v for k, v in current.items() if v}


def test_a_line_that_moves_leaves_its_month_empty_but_listed(spark):
    calendar = spark.createDataFrame([(20230105, 2023, 1), (20230210, 2023, 2)], "date_key int, year int, month int")
    at = lambda month, day: dt.datetime(2023, month, day, tzinfo=dt.timezone.utc)
    rows = [
        (1, 20230105, Decimal("5.00"), at(1, 6)),
        (1, 20230105, Decimal("5.00"), at(1, 6)),
        (1, 20230105, Decimal("7.00"), at(1, 8)),
        (1, 20230210, Decimal("9.00"), at(3, 1)),
        (2, 19000101, Decimal("1.00"), at(4, 1)),
        (3, 20230210, None, at(2, 11)),
    ]
    fact = spark.createDataFrame(rows, "order_line_key long, date_key int, net_amount decimal(15,2), loaded_at timestamp")
    got = sorted((r["year"], r["month"], int(r["as_of_month"]), r["lines"], float(r["revenue"]), r["revenue_change"]) for r in revenue_restatement(fact, calendar).collect())
    assert [row[:5] for row in got] == [
        (2023, 1, 202301, 1, 7.0), (2023, 1, 202302, 1, 7.0), (2023, 1, 202303, 0, 0.0), (2023, 1, 202304, 0, 0.0),
        (2023, 2, 202302, 1, 0.0), (2023, 2, 202303, 2, 9.0), (2023, 2, 202304, 2, 9.0),
    ]
    assert [row[5] for row in got] == [None, 0, -7, 0, None, 9, 0]
    assert revenue_restatement(fact.limit(0), calendar).count() == 0
