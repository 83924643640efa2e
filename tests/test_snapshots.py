"""Stores keep their last state when a run stops between writing and publishing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions.versions import current_lines
from martforge.plans import upsert
from martforge.plans.incremental import DailyRevenueMart
from martforge.plans.upsert import MAX_LAYERS, FactTable
from martforge.schema import RAW_DDL
from martforge.sources.snapshots import SnapshotStore
from martforge.streaming import jobs
from martforge.streaming.versions import BASKETS_DDL, LineVersionStore, keys_in_both
from tests.compare import assert_same_rows, rows_of

START = dt.datetime(2024, 6, 1, 12)


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def line(key, date_key, net, minute, customer=1):
    money = None if net is None else Decimal(net)
    return (key, date_key, customer, 1, 1, 1, 1, 1, money, money, money, money, money, START + dt.timedelta(minutes=minute))


def feed(spark, *lines):
    return spark.createDataFrame(list(lines), RAW_DDL["fact_order_line"])


def test_stop_before_publishing_keeps_stored_lines(spark, scratch, monkeypatch):
    table = FactTable(spark, scratch, range_size=10)
    first = feed(spark, line(1, 20240105, "5.00", 0), line(2, 20240105, "6.00", 0), line(11, 20240105, "7.00", 0))
    second = feed(spark, line(2, 20240105, "8.00", 1), line(3, 20240106, None, 1))
    table.merge(first)
    with monkeypatch.context() as patched:
        patched.setattr(SnapshotStore, "publish", stop)
        with pytest.raises(Stopped):
            table.merge(second)
    assert_same_rows(table.read(), first, key=[0])
    table.merge(second)
    assert_same_rows(table.read(), current_lines(first.unionByName(second)), key=[0])


def test_merge_leaves_other_parts_alone(spark, scratch):
    table = FactTable(spark, scratch, range_size=10)
    table.merge(feed(spark, line(1, 20240105, "5.00", 0), line(11, 20240105, "7.00", 0)))
    before = set(table.read([1]).inputFiles())
    table.merge(feed(spark, line(2, 20240105, "6.00", 1)))
    assert set(table.read([1]).inputFiles()) == before
    assert rows_of(table.read([1]).select("order_line_key")) == [(11,)]
    table.merge(feed(spark))
    assert table.read().count() == 3


def test_merge_writes_its_batch_and_not_the_part(spark, scratch):
    table = FactTable(spark, scratch)
    table.merge(feed(spark, *[line(key, 20240105, "5.00", 0) for key in range(50)]))
    for minute in range(1, MAX_LAYERS + 2):
        before = set(table.read().inputFiles())
        table.merge(feed(spark, line(7, 20240105, "6.00", -minute), line(8, 20240105, f"{minute}.00", minute)))
        assert before < set(table.read().inputFiles()) or minute == MAX_LAYERS
        stored = {row.order_line_key: row.net_amount for row in table.read().collect()}
        assert stored == {key: Decimal(minute if key == 8 else 5) for key in range(50)}
    assert table.store.layers("lines") == {0: 2}


def test_running_totals_between_batches_after_a_stop_and_a_replay(spark, scratch, monkeypatch):
    store = LineVersionStore(spark, scratch, range_size=10)
    first = feed(spark, line(1, 20240105, "5.00", 0), line(2, 20240206, "6.00", 0), line(3, 20240206, None, 0, 2))
    # Line 1 moves to another month, which leaves its old date without lines.
    second = feed(spark, line(1, 20240307, "9.00", 1), line(2, 20240206, "6.00", 0))
    store.apply_batch(first, 0)
    assert sorted(rows_of(jobs.daily_revenue_result(store))) == [
        (20240105, 1, Decimal("5.00")), (20240206, 2, Decimal("6.00")),
    ]
    with monkeypatch.context() as patched:
        patched.setattr(SnapshotStore, "publish", stop)
        with pytest.raises(Stopped):
            store.apply_batch(second, 1)
    assert sorted(rows_of(store.dates().select("date_key"))) == [(20240105,), (20240206,)]
    for _ in range(2):
        store.apply_batch(second, 1)
        assert sorted(rows_of(jobs.daily_revenue_result(store))) == [
            (20240206, 2, Decimal("6.00")), (20240307, 1, Decimal("9.00")),
        ]
    updates = store.date_updates().filter(F.col("batch") == 1).select("date_key", "lines")
    assert sorted(rows_of(updates)) == [(20240105, 0), (20240307, 1)]


def test_refresh_after_a_stop_gives_the_same_mart(spark, scratch, monkeypatch):
    calendar = spark.createDataFrame(
        [(20240105, dt.date(2024, 1, 5)), (20240106, dt.date(2024, 1, 6))], "date_key int, full_date date"
    )
    lines = feed(spark, line(1, 20240105, "5.00", 0), line(1, 20240106, "5.00", 1), line(2, 20249999, None, 1))
    mart = DailyRevenueMart(spark, scratch)
    assert mart.refresh(lines, up_to=F.lit(START))
    with monkeypatch.context() as patched:
        patched.setattr(SnapshotStore, "publish", stop)
        with pytest.raises(Stopped):
            mart.refresh(lines)
    assert rows_of(mart.read(calendar)) == [("2024-01-05", 5.0)]
    assert mart.refresh(lines)
    assert not mart.refresh(lines)
    assert set(rows_of(mart.read(calendar))) == {("2024-01-06", 5.0), (None, None)}


def test_merge_of_new_lines_does_not_move_them_between_tasks(spark, scratch, monkeypatch):
    table = FactTable(spark, scratch)
    with monkeypatch.context() as patched:
        patched.setattr(upsert, "by_key_range", stop)
        table.merge(feed(spark, line(1, 20240105, "5.00", 0), line(2, 20240105, "6.00", 0)))
        table.merge(feed(spark, line(2, 20240105, "7.00", 1)))
    assert sorted(rows_of(table.read().select("order_line_key", "net_amount"))) == [(1, Decimal("5.00")), (2, Decimal("7.00"))]


def test_a_batch_adds_to_stored_lines_and_baskets_without_writing_them_anew(spark, scratch):
    store = LineVersionStore(spark, scratch)
    files = lambda: {file for name, schema in (("lines", RAW_DDL["fact_order_line"]), ("baskets", BASKETS_DDL)) for file in store.store.read(name, schema).inputFiles()}
    store.apply_batch(feed(spark, *[line(key, 20240105, "5.00", 0) for key in range(20)]), 0)
    for minute in range(1, MAX_LAYERS + 2):
        before = files()
        store.apply_batch(feed(spark, line(3, 20240105, f"{minute}.00", minute), line(4, 20240105, "9.00", -minute)), minute)
        assert before < files() or minute == MAX_LAYERS
        assert rows_of(store.baskets().select("lines", "revenue")) == [(20, Decimal(95 + minute))]


def test_keys_in_both_finds_single_keys_of_any_size(spark):
    some, others = [-65, -64, -1, 0, 63, 64, 2**62 + 5], [-65, -63, -1, 1, 63, 65, 2**62 + 5, 2**62 + 5]
    frames = [spark.createDataFrame([(key,) for key in keys], "order_line_key bigint") for keys in (some, others)]
    assert sorted(rows_of(keys_in_both(*frames))) == [(-65,), (-1,), (63,), (2**62 + 5,)]


def test_daily_totals_follow_corrections_while_stored_lines_stay_where_they_are(spark, scratch):
    store = LineVersionStore(spark, scratch)
    store.apply_batch(feed(spark, line(1, 20240105, "5.00", 0), line(2, 20240105, "6.00", 0)), 0)
    before = set(store.current_fact().inputFiles())
    store.apply_batch(feed(spark, line(2, 20240106, "7.00", 1)), 1)
    assert before < set(store.current_fact().inputFiles())
    assert sorted(rows_of(jobs.daily_revenue_result(store))) == [(20240105, 1, Decimal("5.00")), (20240106, 1, Decimal("7.00"))]


def test_refresh_leaves_stored_lines_where_they_are(spark, scratch):
    lines = feed(spark, line(1, 20240105, "5.00", 0), line(2, 20240105, "6.00", 1))
    mart = DailyRevenueMart(spark, scratch)
    assert mart.refresh(lines, up_to=F.lit(START))
    before = set(mart.lines.current_fact().inputFiles())
    assert mart.refresh(lines)
    assert before < set(mart.lines.current_fact().inputFiles())


def test_a_batch_is_read_once(spark, scratch):
    store, read = LineVersionStore(spark, scratch), spark.sparkContext.accumulator(0)
    lines = [line(1, 20240105, "5.00", 0), line(2, None, None, 0, None), line(2, None, None, 0, None)]
    store.apply_batch(feed(spark, *lines), 0)
    arriving = spark.sparkContext.parallelize([line(1, 20240106, "7.00", 1), line(3, 20240105, None, 1)], 2)
    store.apply_batch(spark.createDataFrame(arriving.map(lambda row: read.add(1) or row), RAW_DDL["fact_order_line"]), 1)
    assert read.value == 2
    assert sorted(rows_of(jobs.daily_revenue_result(store))) == [(20240105, 1, None), (20240106, 1, Decimal("7.00"))]
    store.apply_batch(feed(spark), 2)
    assert store.store.mark() == 1 and store.current_fact().count() == 3
