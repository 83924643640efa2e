"""Recommendations and clusters do not depend on how many products are met at a time."""

from collections import Counter

import pytest

from martforge.operators import graph, recommend
from martforge.sources.star import load_star
from tests.compare import rows_of


@pytest.fixture(scope="module")
def star(spark, sf0001):
    return load_star(spark, sf0001)


def test_block_size_changes_no_recommendation(star):
    small, whole = (sorted(rows_of(recommend.recommend_for_anchors(star, 20240201, block=block))) for block in (2, 10_000))
    assert len(whole) > 4 and small == whole


def test_number_of_best_sellers_changes_no_cluster(star):
    few, all_products = (sorted(rows_of(graph.product_affinity_components(star.fact, best_sellers=n))) for n in (1, 10_000))
    assert few == all_products


COUNTS = "customer_key bigint, product_key bigint, n bigint"


@pytest.mark.parametrize("most", [1, 10_000])
def test_pairs_of_large_and_unknown_customers(spark, monkeypatch, most):
    monkeypatch.setattr(recommend, "SENT_ROWS", most)
    # Customers 1 and 2 have more anchors than a slice holds; a repeated row counts again.
    bought = [(1, p, p) for p in range(1, 10)] + [(2, p, 1) for p in range(3, 9)] + [(3, 1, 2), (3, 4, 5), (3, 4, 5), (4, 7, 1), (None, 1, 9), (None, 2, 9)]
    want = Counter()
    for customer, a, n in bought:
        for other, p, m in bought:
            if customer is not None and customer == other and a != p and p <= 4:
                want[a, p] += n * m
    counts = spark.createDataFrame(bought, COUNTS)
    found = recommend.co_purchases(counts, counts.where("product_key <= 4"), chunk=2)
    assert {(a, p): freq for a, p, freq in rows_of(found)} == want


def test_pair_counting_moves_each_purchase_once(spark):
    counts = spark.createDataFrame([(1, 1, 1), (1, 2, 1)], COUNTS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = recommend.co_purchases(counts, counts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Purchases are not joined with the sizes of customers by a shuffle before they meet.
    assert plan.count("SortMergeJoin") == 1
