"""The load monitor over made-up arrivals, stopped and started again between batches."""

import datetime as dt

from martforge.schema import RAW_DDL, struct_type
from martforge.streaming.feed import read_feed, run_to_end
from martforge.streaming.jobs import start_load_monitor

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _land(spark, folder, rows):
    """Append (minutes after the start, line, date_key) as one arrival file."""
    names = [field.name for field in struct_type(RAW_DDL["fact_order_line"])]
    values = [{"loaded_at": START + dt.timedelta(minutes=minute), "order_line_key": line, "date_key": day} for minute, line, day in rows]
    full = [tuple(value.get(name) for name in names) for value in values]
    spark.createDataFrame(full, struct_type(RAW_DDL["fact_order_line"])).coalesce(1).write.mode("append").parquet(folder)


def test_restarts_neither_lose_nor_repeat_an_hour_and_state_stays_small(spark, scratch):
    arrivals = [(minute, minute % 90 if minute % 7 else minute // 2, 20240229 if minute % 5 else 20240220 if minute % 3 else 20240230) for minute in range(0, 1500, 2)]
    held = []
    for start in range(0, len(arrivals), 150):
        _land(spark, scratch + "/landing", arrivals[start : start + 150])
        query = start_load_monitor(read_feed(spark, scratch + "/landing"), scratch + "/hours", scratch + "/checkpoint")
        run_to_end(query)
        held.append(query.lastProgress.stateOperators[0].numRowsTotal)
    _land(spark, scratch + "/landing", [(3000, None, None)])
    run_to_end(start_load_monitor(read_feed(spark, scratch + "/landing"), scratch + "/hours", scratch + "/checkpoint"))

    hours = {}
    for minute, line, day in arrivals:
        hours.setdefault(minute // 60, []).append((line, day == 20240220))
    want = [(START + dt.timedelta(hours=h), len(rows), len({line for line, _ in rows}), sum(late for _, late in rows)) for h, rows in sorted(hours.items())]
    got = spark.read.parquet(scratch + "/hours").orderBy("window_start").collect()
    assert [(row["window_start"].astimezone(dt.timezone.utc), row["rows_arrived"], row["distinct_lines"], row["late_rows"]) for row in got] == want
    # Lines of two or three hours, however long the stream runs.
    assert max(held) <= 100
