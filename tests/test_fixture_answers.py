"""Known answers on the hand-made star (see tests/fixture.py)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.functions.dates import date_dimension
from martforge.operators import kpis, leaderboards, recommend, windows
from tests.compare import rows_of
from tests.fixture import fixture_star


@pytest.fixture(scope="module")
def star(spark):
    return fixture_star(spark)


def by(df, *cols):
    return rows_of(df.orderBy(*cols))


def test_overall_kpis(star):
    assert rows_of(kpis.overall_kpis(star.fact)) == [(950.0, 326.0, 34.32, 135.71, 40.0)]


def test_customer_clv(star):
    assert by(kpis.customer_clv(star.fact), "customer_key") == [
        (1, 470.0, 3), (2, 240.0, 2), (3, 240.0, 1), (4, 0.0, 1), (5, None, 1)
    ]


def test_running_revenue_profit(star):
    rows = by(windows.running_revenue_profit(star), "full_date")
    assert [r[2] for r in rows] == [280, 520, 610, 850, 950, 950]
    assert [r[4] for r in rows] == [100, 190, 220, 316, 326, 326]


def test_basket_labels(star):
    labels = [r[4] for r in rows_of(windows.basket_vs_aov(star.fact))]
    assert labels.count("Above Average") == 3 and labels.count("Below Average") == 5


def test_running_clv_shares_end_of_day(star):
    rows = dict((r[0], r[4]) for r in rows_of(windows.running_clv(star)))
    assert [rows[i] for i in range(1, 10)] == [280, 280, 370, 150, 240, 240, 470, 0, None]


def test_purchase_sequence(star):
    rows = dict((r[0], r[3]) for r in rows_of(windows.purchase_sequence(star.fact)))
    assert [rows[i] for i in range(1, 10)] == [1, 1, 2, 1, 2, 1, 3, 1, 1]


def test_category_margin_rank(star):
    assert by(windows.category_margin_rank(star), "margin_rank") == [
        ("B", 390.0, 156.0, 40.0, 1), ("A", 560.0, 200.0, 35.71, 2), ("C", 0.0, -30.0, None, 3)
    ]


def test_monthly_growth(star):
    rows = by(windows.monthly_growth(star), "year", "month")
    assert [(r[1], r[3], r[5]) for r in rows] == [(1, 610.0, None), (2, 240.0, -60.66), (4, 100.0, -58.33)]


def test_moving_average(star):
    rows = by(windows.revenue_moving_average(star), "full_date")
    assert [round(r[3], 4) for r in rows] == [280, 260, 203.3333, 190, 143.3333, 170]


def test_product_rank_and_contribution(star):
    rows = by(windows.product_contribution(star), "category_name", "product_name")
    assert rows == [
        ("A", "Alpha", 280.0, 1, 50.0), ("A", "Beta", 280.0, 1, 50.0), ("B", "Gamma", 390.0, 1, 100.0), ("C", "Delta", 0.0, 1, None)
    ]


def test_purchase_intervals(star):
    rows = by(windows.purchase_intervals(star), "customer_key", "full_date")
    assert [(r[0], r[3]) for r in rows] == [(1, None), (1, 2), (1, 94), (2, None), (2, 24), (3, None), (4, None), (5, None)]


def test_spending_quartiles_tie_straddles_tiers(star):
    rows = by(windows.spending_quartiles(star.fact), "customer_key")
    assert [r[2] for r in rows] == [1, 1, 2, 3, 4]


def test_cross_sell(star):
    assert by(recommend.cross_sell(star.fact, 1), "product_key") == [(2, 4, 20240410), (3, 1, 20240107)]


@pytest.mark.parametrize(
    "anchor, expected",
    [
        (1, [(2, 110.27), (3, 41.8), (4, 26.4), (5, 10.2)]),
        (6, [(3, 26.8), (4, 26.4), (2, 25.27), (1, 14.82)]),
        (11, [(3, 26.8), (4, 26.4), (2, 25.27), (1, 14.82)]),
    ],
)
def test_recommend_products(star, anchor, expected):
    got = rows_of(recommend.recommend_products(star, anchor, 20240201))
    assert [(r[0], r[2]) for r in got] == expected


def test_all_anchors_equal_single_anchor(star):
    every = recommend.recommend_for_anchors(star, 20240201)
    for anchor in range(1, 7):
        single = [(r[0], r[2]) for r in rows_of(recommend.recommend_products(star, anchor, 20240201))]
        many = [(r[2], r[4]) for r in by(every.filter(F.col("anchor_key") == anchor), "rec_rank")]
        assert many == single


def test_top_customers_and_leaderboard(star):
    top = rows_of(leaderboards.top_customers(star.fact, 3))
    assert [r[3] for r in top] == ["Customer 1", "Customer 2", "Customer 3"]
    lb = rows_of(leaderboards.category_leaderboard(star, "profit_margin_pct"))
    assert [(r[0], r[1]) for r in sorted(lb)] == [(1, "B"), (2, "A"), (3, "C")]
    with pytest.raises(ValueError):
        leaderboards.category_leaderboard(star, "revenue")


def test_empty_fact(spark, star):
    empty = star.with_fact(star.fact.limit(0))
    assert rows_of(kpis.overall_kpis(empty.fact)) == [(0.0, 0.0, 0.0, 0.0, 0.0)]
    assert rows_of(kpis.daily_revenue(empty)) == []
    scores = rows_of(recommend.recommendation_scores(empty, 1, 20240201))
    assert sorted(r[2] for r in scores) == [0.0] * 5


def test_calendar_week_blocks(spark):
    rows = dict((r[1], r) for r in rows_of(date_dimension(spark, "1995-01-01", 1)))
    assert rows["1995-01-01"][7] == 1
    last = rows_of(date_dimension(spark, "2024-12-31", 1))[0]
    assert last[0] == 20241231 and last[4] == "December " and last[7] == 53
