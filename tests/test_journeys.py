"""Purchase sequences against following every customer by hand, and audience overlaps against exact sets."""

from itertools import combinations

import pytest

from martforge.operators.journeys import frequent_purchase_sequences
from martforge.plans import reports
from martforge.sources.star import load_star


def _follows(days, keys):
    """Whether a history (products by day, in order) has ``keys`` on increasing days: each is taken as early as it can be."""
    at = 0
    for key in keys:
        while at < len(days) and key not in days[at]:
            at += 1
        if at == len(days):
            return False
        at += 1
    return True


def _expected(lines, min_customers, min_percent):
    histories = {}
    for customer, day, product in lines:
        histories.setdefault(customer, {}).setdefault(day, set()).add(product)
    histories = [[items for _, items in sorted(days.items())] for days in histories.values()]
    count = lambda keys: sum(_follows(days, keys) for days in histories)
    enough = lambda n: n >= min_customers and 100 * n >= min_percent * len(histories)
    known = {(p,): count((p,)) for p in {line[2] for line in lines}}
    products, found = [keys[0] for keys, n in known.items() if enough(n)], {}
    level = [(p,) for p in products]
    while level:
        longer = {keys + p: count(keys + p) for keys in level for p in ((x,) for x in products)}
        longer = {keys: n for keys, n in longer.items() if enough(n)}
        for keys, n in longer.items():
            found[">".join(map(str, keys))] = (len(keys), n, pytest.approx(100 * n / known[keys[:-1]]))
        known |= longer
        level = list(longer)
    return found


def _got(frame):
    return {row["products"]: (row["steps"], row["customers"], row["continued_pct"]) for row in frame.collect()}


def test_every_sequence_with_a_hot_customer(spark):
    lines = [(1, day, product) for day in range(60) for product in range(1, 7)]
    lines += [(c, day, (c * day + day) % 5 + 1) for c in range(2, 42) for day in range(c % 9 + 1)] + [(c, 3, 77) for c in range(2, 8)]
    fact = spark.createDataFrame(lines, "customer_key long, date_key int, product_key long")
    got = _got(frequent_purchase_sequences(fact, 6, 15))
    assert got == _expected(lines, 6, 15)
    assert max(steps for steps, _, _ in got.values()) >= 4


def test_sequences_of_the_sales(spark, sf0001):
    fact = load_star(spark, sf0001).fact
    lines = [tuple(row) for row in fact.select("customer_key", "date_key", "product_key").collect()]
    assert _got(frequent_purchase_sequences(fact)) == _expected(lines, 20, 5)
    assert _got(frequent_purchase_sequences(fact.limit(0))) == {}


def test_overlaps_are_near_the_exact_ones(spark, sf001):
    star = load_star(spark, sf001)
    audiences = {}
    for name, customer in star.fact.join(star.category, "category_key").select("category_name", "customer_key").distinct().collect():
        audiences.setdefault(name, set()).add(customer)
    rows = {(row["category_name"], row["other_category"]): row for row in reports.category_audience_overlap(spark, sf001).collect()}
    assert rows.keys() == set(combinations(sorted(audiences), 2))
    for (a, b), row in rows.items():
        either = len(audiences[a] | audiences[b])
        assert abs(row["customers_either"] - either) <= 0.05 * either
        assert abs(row["customers_both"] - len(audiences[a] & audiences[b])) <= 0.05 * either
