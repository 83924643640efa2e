"""Reports that need the fact for several results read it once."""

import pytest

from martforge.operators import models, quality
from martforge.plans import reports
from martforge.sources.workspace import reliable_checkpoint


def _fact_scans(frame):
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Relation" in line and "order_line_key" in line]


def test_foreign_key_check_reads_the_fact_once(spark, sf0001):
    assert len(_fact_scans(reports.foreign_key_violations(spark, sf0001))) == 1


@pytest.mark.parametrize("name", ["line_financials", "price_order_lines"])
def test_priced_lines_read_the_fact_once(spark, sf0001, name):
    assert len(_fact_scans(getattr(reports, name)(spark, sf0001))) == 1


@pytest.mark.parametrize("name", ["cross_sell", "cross_sell_lookback", "recommendation_scores", "recommend_products", "recommendation_backtest", "calendar_audit"])
def test_reports_with_several_branches_write_the_lines_they_need_once(spark, sf0001, name, monkeypatch):
    written = []
    for module in (reports, quality):
        monkeypatch.setattr(module, "reliable_checkpoint", lambda frame: written.append(frame) or reliable_checkpoint(frame))
    result = getattr(reports, name)(spark, sf0001)
    assert [len(_fact_scans(frame)) for frame in written] == [1]
    assert _fact_scans(result) == []


@pytest.mark.parametrize("name", ["repeat_purchase_propensity", "clv_forecast", "customer_kmeans_segments"])
def test_models_read_the_fact_once_however_often_they_are_fit(spark, sf0001, name, monkeypatch):
    written = []
    monkeypatch.setattr(models, "reliable_checkpoint", lambda frame: written.append(frame) or reliable_checkpoint(frame))
    result = getattr(reports, name)(spark, sf0001)
    assert sum(len(_fact_scans(frame)) for frame in written) == 1
    assert _fact_scans(result) == []


def test_rejected_lines_are_not_gathered_by_customer(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.quarantined_order_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(order_line_key" in plan and "hashpartitioning(customer_key" not in plan


def test_growing_dimensions_are_joined_while_lines_are_narrow(spark, sf0001):
    plan = reports.enriched_order_lines(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    tables = [line for line in plan.splitlines() if "Relation" in line]
    assert ["order_line_key" in tables[0], "registration_date" in tables[1], "launch_date" in tables[2]] == [True] * 3
