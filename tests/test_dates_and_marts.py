"""Date keys that are no dates, means that are not rounded, and marts with a bad value."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martforge.functions.dates import key_to_date
from martforge.operators.windows import revenue_moving_average
from martforge.plans import reports
from martforge.schema import MART_DDL
from martforge.sources.marts import read_mart, read_marts


def test_only_eight_digits_are_a_date(spark):
    keys = spark.createDataFrame([(k,) for k in (20230101, 202301011, 2023010, 20230229, 0, -20230101, None)], "date_key int")
    found = {r.date_key: r.day for r in keys.select("date_key", key_to_date("date_key").alias("day")).collect()}
    assert found.pop(20230101) == dt.date(2023, 1, 1)
    assert set(found.values()) == {None}


def test_moving_average_is_not_rounded(spark):
    days = [(20230100 + i, dt.date(2023, 1, i)) for i in range(1, 4)]
    fact = spark.createDataFrame([(key, amount) for (key, _), amount in zip(days, ("0.01", "0.01", "0.02"))], "date_key int, amount string")
    star = SimpleNamespace(
        fact=fact.select("date_key", F.col("amount").cast("decimal(15,2)").alias("net_amount")),
        date=spark.createDataFrame(days, "date_key int, full_date date"),
    )
    last = revenue_moving_average(star).orderBy(F.desc("full_date")).first()
    assert last.moving_avg_3day == pytest.approx(0.04 / 3, abs=1e-15)


def test_marts_are_overwritten_and_a_bad_value_in_any_column_fails(spark, sf0001):
    first = sorted(map(str, reports.kpi_mart_publish(spark, sf0001).collect()))
    assert sorted(map(str, reports.kpi_mart_publish(spark, sf0001).collect())) == first
    (folder,) = [f.path for f in os.scandir(os.path.join(spark.conf.get("spark.checkpoint.dir"), "kpi_marts")) if len(f.name) == 8]
    assert {name: frame.count() > 0 for name, frame in read_marts(spark, folder).items()} == dict.fromkeys(MART_DDL, True)
    name = next(n for n in MART_DDL if "full_date" in MART_DDL[n])
    with open(os.path.join(folder, name, "part-bad.csv"), "w") as file:
        # A made-up broken row: its date is no date.
        file.write("full_date,revenue\nnot-a-date,1.00\n")
    mart = read_mart(spark, folder, name)
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        mart.agg(F.sum(mart.columns[-1])).collect()
