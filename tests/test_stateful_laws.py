"""Laws of the stateful jobs: merges, incremental refresh, streams, parallel numbering, components."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.functions.rownum import ntile, rank_within
from martforge.functions.versions import current_lines
from martforge.operators import graph, kpis
from martforge.plans.incremental import DailyRevenueMart
from martforge.plans.upsert import FactTable, feed_between
from martforge.sources.star import load_star, read_table
from martforge.streaming import jobs
from martforge.streaming.feed import read_feed, run_to_end
from martforge.streaming.versions import LineVersionStore
from tests.compare import assert_same_rows, rows_of

CUTS = ["2022-01-01 00:00:00", "2023-01-01 00:00:00", "2024-01-01 00:00:00", None]


def _slices(feed):
    bounds = list(zip([None] + CUTS[:-1], CUTS))
    return [feed_between(feed, lo, hi) for lo, hi in bounds]


def test_upsert_any_batching_any_order_and_reruns(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "fact_order_line")
    want = current_lines(feed)
    slices = _slices(feed)
    forward = FactTable(spark, os.path.join(scratch, "forward"), range_size=500)
    for s in slices:
        forward.merge(s)
    shuffled = FactTable(spark, os.path.join(scratch, "shuffled"), range_size=500)
    order = slices[::-1] + [slices[1], slices[1]]
    for s in order:
        shuffled.merge(s)
    assert_same_rows(forward.read(), want, key=[0])
    assert_same_rows(shuffled.read(), want, key=[0])


def test_incremental_mart_equals_full_recompute(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "fact_order_line")
    calendar = read_table(spark, sf0001, "dim_date")
    mart = DailyRevenueMart(spark, scratch)
    for cut in CUTS:
        assert mart.refresh(feed, up_to=cut)
    assert not mart.refresh(feed)
    assert_same_rows(mart.read(calendar), kpis.daily_revenue(load_star(spark, sf0001)), key=[0])


def _land(spark, sf_dir, folder, slices):
    feed = spark.read.parquet(os.path.join(sf_dir, "fact_order_line.parquet"))
    for s in _slices(feed)[slices]:
        s.coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_neither_loses_nor_doubles(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    store = LineVersionStore(spark, os.path.join(scratch, "store"), range_size=500)
    _land(spark, sf0001, landing, slice(0, 2))
    run_to_end(store.start(read_feed(spark, landing, 1), checkpoint))
    _land(spark, sf0001, landing, slice(2, None))
    # A restart with the same checkpoint picks up only the new files.
    store = LineVersionStore(spark, os.path.join(scratch, "store"), range_size=500)
    run_to_end(store.start(read_feed(spark, landing, 1), checkpoint))
    star = load_star(spark, sf0001)
    assert_same_rows(store.current_fact(), star.fact, key=[0])
    assert_same_rows(jobs.overall_kpis_result(store), kpis.overall_kpis(star.fact))
    daily = star.fact.groupBy("date_key").agg(F.count("*").alias("lines"), F.sum("net_amount").cast("decimal(25,2)").alias("r"))
    assert_same_rows(jobs.daily_revenue_result(store), daily, key=[0])


def test_replayed_batch_gives_same_changes(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "fact_order_line")
    store = LineVersionStore(spark, scratch, range_size=500)
    slices = _slices(feed)
    for i, s in enumerate(slices):
        store.apply_batch(s, i)
    store.apply_batch(slices[-1], len(slices) - 1)
    assert_same_rows(store.current_fact(), current_lines(feed), key=[0])
    assert_same_rows(jobs.overall_kpis_result(store), kpis.overall_kpis(current_lines(feed)))


def test_parallel_ntile_equals_builtin(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1.0, 2.0, 2.0, 3.5, float(i)])) for i in range(1, 203)]
    df = spark.createDataFrame(rows, "k bigint, v double")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    for tiles in (1, 3, 4, 7, 500):
        got = ntile(df, order, tiles, "t")
        want = df.withColumn("t", F.ntile(tiles).over(Window.orderBy(*order)))
        assert_same_rows(got.select("k", "t"), want.select("k", "t"), key=[0])


def test_parallel_rank_equals_builtin(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), f"p{i}", rng.choice([None, 1.0, 2.0, 2.0, 5.0])) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, name string, v double")
    got = rank_within(df, ["g"], "v", "r", ["name"])
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    assert_same_rows(got.select("g", "name", "r"), want.select("g", "name", "r"), key=[0, 1])


def test_components_match_brute_force(spark, sf0001):
    fact = load_star(spark, sf0001).fact
    pairs = {}
    buyers = {}
    for c, p in rows_of(fact.select("customer_key", "product_key").distinct()):
        buyers.setdefault(p, set()).add(c)
    products = sorted(buyers)
    parent = {p: p for p in products}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(products):
        for b in products[i + 1:]:
            if len(buyers[a] & buyers[b]) >= 3:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    want = {p: min(q for q in products if find(q) == find(p)) for p in products}
    got = dict(rows_of(graph.product_affinity_components(fact)))
    assert got == want
