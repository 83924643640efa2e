"""Approximate reports stay within their stated error of the exact answer."""

import os

from martforge.plans import reports
from martforge.sqlref import reference_sql
from tests.compare import duck, rows_of

EXACT = os.path.join(os.path.dirname(__file__), "..", "martforge", "operators", "sql", "exact")


def exact(path, name):
    with open(os.path.join(EXACT, f"{name}.sql"), encoding="utf-8") as f:
        return rows_of(duck(path, f.read()))


def test_daily_distinct_within_5_percent(spark, sf001):
    got = dict(rows_of(reports.approx_daily_distinct_customers(spark, sf001)))
    want = dict(exact(sf001, "approx_daily_distinct_customers"))
    assert got.keys() == want.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in want.items())


def _rank_ok(sorted_values, value, target, slack):
    lo = sum(1 for v in sorted_values if v < value)
    hi = sum(1 for v in sorted_values if v <= value)
    return lo - slack <= target <= hi + slack


def test_basket_quantile_ranks(spark, sf001):
    values = sorted(r[0] for r in exact(sf001, "basket_revenues") if r[0] is not None)
    n = len(values)
    got = dict(rows_of(reports.approx_basket_value_quantiles(spark, sf001)))
    assert sorted(got) == [0.5, 0.9, 0.99]
    for fraction, v in got.items():
        assert _rank_ok(values, v, fraction * n, 0.01 * n)


def test_top_products(spark, sf001):
    units = dict(exact(sf001, "product_units"))
    got = dict(rows_of(reports.approx_top_products(spark, sf001)))
    assert len(got) == min(20, len(units))
    twentieth = sorted(units.values(), reverse=True)[19]
    for p, u in got.items():
        assert abs(u - units[p]) <= 0.01 * abs(units[p])
        assert units[p] >= 0.98 * twentieth
    for p, u in units.items():
        if u > 1.02 * twentieth:
            assert p in got


def test_exact_sql_is_not_an_oracle():
    import pytest

    with pytest.raises(KeyError):
        reference_sql("approx_top_products")
