"""Association rules against counting every combination of products."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from martforge.operators.baskets import basket_association_rules


def _expected(lines, min_baskets, per_mille, min_confidence):
    baskets = defaultdict(set)
    for customer, day, product in lines:
        baskets[customer, day].add(product)
    n = len(baskets)
    held = Counter(some for items in baskets.values() for size in range(1, len(items) + 1) for some in combinations(sorted(items), size))
    rules = {}
    for items, count in held.items():
        if len(items) > 1 and count >= min_baskets and 1000 * count >= per_mille * n:
            for one in items:
                others = tuple(x for x in items if x != one)
                if count >= min_confidence * held[others]:
                    confidence = count / held[others]
                    rules[",".join(map(str, others)), one] = (count, pytest.approx(confidence), pytest.approx(confidence * n / held[(one,)]))
    return rules


def _got(frame):
    return {(r["antecedent"], r["consequent"]): (r["baskets"], r["confidence"], r["lift"]) for r in frame.collect()}


def _fact(spark, lines):
    return spark.createDataFrame(lines, "customer_key long, date_key int, product_key long")


def test_every_set_of_products_with_a_hot_customer(spark):
    lines = [(1, day, product) for day in range(40) for product in range(1, 8) if (day * product) % 5 < 3]
    lines += [(c, 1, p) for c in range(2, 160) for p in (c % 7 + 1, c % 3 + 8, 110, c % 7 + 1)]
    got = _got(basket_association_rules(_fact(spark, lines), min_baskets=10, min_per_mille=60, min_confidence=0.5))
    assert got == _expected(lines, 10, 60, 0.5)
    assert any(key.count(",") >= 2 for key, _ in got) and ("8", 110) in got and ("9,110", 8) not in got


def test_values_on_a_threshold_pass(spark):
    # 10 of 10,000 baskets hold both products: 0.1%, and a tenth of the 100 that hold the first.
    lines = [(c, 1, 1) for c in range(100)] + [(c, 1, 2) for c in range(10)] + [(c, 1, 3) for c in range(100, 10_000)]
    assert _got(basket_association_rules(_fact(spark, lines))) == _expected(lines, 10, 1, 0.1) != {}
    assert _got(basket_association_rules(_fact(spark, lines + [(10_001, 1, 1)]))) == {}
    assert _got(basket_association_rules(_fact(spark, lines[:1]).limit(0))) == {}
