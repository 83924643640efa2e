"""The warehouse build accounts for every row, and the reset empties or drops what it built."""

import pytest

from martforge.functions.versions import current_lines
from martforge.plans import build
from martforge.sources.star import load_star


def test_build_accounts_for_all_rows_then_reset(spark, sf0001, scratch):
    raw = load_star(spark, sf0001, current=False)
    build.create_database(spark, "warehouse_test", scratch)
    report = {r.table_name: r for r in build.build_warehouse(raw, "warehouse_test").collect()}
    assert set(report) == set(build.WAREHOUSE_TABLES)
    for name, row in report.items():
        assert row.rows_read == raw.table(name).count()
        lines = current_lines(raw.fact).count() if name == build.FACT else row.rows_read
        assert row.rows_written > 0 and row.rows_written + row.rows_quarantined == lines

    emptied = build.reset_warehouse(spark, "warehouse_test").collect()
    assert [(r.table_name, r.rows_before, r.rows_after) for r in emptied] == [(t, report[t].rows_written, 0) for t in build.WAREHOUSE_TABLES]
    dropped = build.reset_warehouse(spark, "warehouse_test", drop=True).collect()
    assert {r.rows_after for r in dropped} == {None}
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        spark.table(f"warehouse_test.{build.FACT}").count()
