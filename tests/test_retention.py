"""Data retention on a stored customer table: what stays the same, and what a rerun or a stop leaves."""

import datetime as dt
import os
from dataclasses import replace

import pytest

from martforge.operators.analytics import customer_segment_revenue
from martforge.plans import build, retention
from martforge.schema import RAW_DDL
from martforge.sources.star import load_star
from tests.compare import assert_same_rows

SINCE = dt.date(2023, 1, 1)


def test_stored_table_is_replaced_once(spark, sf0001, scratch):
    star = load_star(spark, sf0001)
    build.create_database(spark, "retention_test", os.path.join(scratch, "database"))
    table = "retention_test.customers"
    star.customer.write.option("path", os.path.join(scratch, "loaded")).saveAsTable(table)
    figures = customer_segment_revenue(star).collect()

    # A stop between writing and moving leaves the table as it was.
    retention.retained_customers(spark.table(table), star.fact, SINCE).write.parquet(os.path.join(scratch, "stopped"))
    assert_same_rows(spark.table(table), star.customer, key=[0])

    former = retention.enforce_retention(table, star.fact, SINCE, os.path.join(scratch, "first"))
    assert former.endswith("/loaded")
    once = spark.table(table).collect()
    erased = {r.customer_key for r in once if r.customer_id == f"{retention.ERASED}{r.customer_key}"}
    assert 0 < len(erased) < len(once) == star.customer.count()
    stored = spark.read.parquet(os.path.join(scratch, "first"))
    assert sorted(map(str, stored.collect())) == sorted(map(str, once))
    assert spark.table(table).columns == star.customer.columns
    after = replace(star, customer=spark.table(table))
    assert sorted(map(str, customer_segment_revenue(after).collect())) == sorted(map(str, figures))

    retention.enforce_retention(table, star.fact, SINCE, os.path.join(scratch, "second"))
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, once))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        retention.enforce_retention(table, star.fact, SINCE, os.path.join(scratch, "second"))


def test_persons_are_judged_by_all_their_rows(spark):
    old, new = dt.date(2021, 5, 1), dt.date(2023, 1, 1)
    # Customers made up for this test.
    rows = [
        (1, " a1 ", old), (2, "A1", None),  # the second key bought lately
        (3, "b2", old), (4, "B2", new),  # registered again lately
        (5, "c3", old), (6, None, old), (7, " ", new), (8, "", None), (9, "6", new),
    ]
    customers = spark.createDataFrame([(k, i, "F", "30-39", "Bonn", "West", d, "Retail") for k, i, d in rows], RAW_DDL["dim_customer"])
    lines = spark.createDataFrame([(2, 20230101), (2, 20240101), (5, 20221231), (77, 20240101), (8, 20241301)], "customer_key long, date_key int")
    kept = retention.retained_customers(customers, lines, SINCE)
    found = {r.customer_key: r for r in kept.collect()}
    assert {k for k, r in found.items() if r.city} == {1, 2, 3, 4, 7, 8, 9}
    assert tuple(found[5]) == (5, "ERASED-5", None, None, None, "West", None, "Retail")
    assert tuple(found[1]) == (1, " a1 ", "F", "30-39", "Bonn", "West", old, "Retail")
    assert retention.retained_customers(customers.limit(0), lines, SINCE).count() == 0
