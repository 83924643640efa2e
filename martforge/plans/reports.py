"""Named reports: each opens the star under a folder and returns one lazy result frame.

Every report takes ``(spark, path)``, where ``path`` is a folder holding the
star's Parquet tables (``fact_order_line.parquet``, ``dim_date.parquet``, ...).
Reports over order lines use the current version of each line.  Result
columns are cast to their published types.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import (
    analytics,
    approx,
    baskets,
    factors,
    graph,
    joins,
    journeys,
    kpis,
    leaderboards,
    models,
    quality,
    recommend,
    restatement,
    warehouse,
    windows,
)
from martforge.plans import build, marts, retention
from martforge.sources.star import load_star, read_table
from martforge.sources.workspace import checkpoint_root, new_run_folder, reliable_checkpoint
from martforge.schema import PRIMARY_KEYS, Star

# Parameters of the recommendation reports.
ANCHOR = 11
RECENT_SINCE = 20240201
TOP_K = 4
LOOKBACK_AS_OF = "2024-12-31"
LOOKBACK_MONTHS = 12


def typed(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast ``df`` to the ``name type, ...`` column list."""
    from martforge.schema import struct_type

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct_type(ddl).fields])


def revenue_profit_totals(spark: SparkSession, path: str) -> DataFrame:
    return kpis.revenue_profit_totals(load_star(spark, path).fact)


def profit_margin(spark: SparkSession, path: str) -> DataFrame:
    return kpis.profit_margin(load_star(spark, path).fact)


def order_baskets(spark: SparkSession, path: str) -> DataFrame:
    return kpis.order_baskets(load_star(spark, path).fact)


def average_order_value(spark: SparkSession, path: str) -> DataFrame:
    return kpis.average_order_value(load_star(spark, path).fact)


def customer_purchase_days(spark: SparkSession, path: str) -> DataFrame:
    return kpis.customer_purchase_days(load_star(spark, path).fact)


def repeat_purchase_rate(spark: SparkSession, path: str) -> DataFrame:
    return kpis.repeat_purchase_rate(load_star(spark, path).fact)


def overall_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.overall_kpis(load_star(spark, path).fact)


def customer_clv(spark: SparkSession, path: str) -> DataFrame:
    return kpis.customer_clv(load_star(spark, path).fact)


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return kpis.daily_revenue(load_star(spark, path))


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return kpis.monthly_revenue(load_star(spark, path))


def category_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.category_kpis(load_star(spark, path))


def product_revenue(spark: SparkSession, path: str) -> DataFrame:
    return kpis.product_revenue(load_star(spark, path))


def customer_purchase_dates(spark: SparkSession, path: str) -> DataFrame:
    return kpis.customer_purchase_dates(load_star(spark, path))


def running_revenue_profit(spark: SparkSession, path: str) -> DataFrame:
    return windows.running_revenue_profit(load_star(spark, path))


def basket_vs_aov(spark: SparkSession, path: str) -> DataFrame:
    return windows.basket_vs_aov(load_star(spark, path).fact)


def running_clv(spark: SparkSession, path: str) -> DataFrame:
    return windows.running_clv(load_star(spark, path))


def purchase_sequence(spark: SparkSession, path: str) -> DataFrame:
    return windows.purchase_sequence(load_star(spark, path).fact)


def category_margin_rank(spark: SparkSession, path: str) -> DataFrame:
    return windows.category_margin_rank(load_star(spark, path))


def monthly_growth(spark: SparkSession, path: str) -> DataFrame:
    return windows.monthly_growth(load_star(spark, path))


def revenue_moving_average(spark: SparkSession, path: str) -> DataFrame:
    return windows.revenue_moving_average(load_star(spark, path))


def product_rank_in_category(spark: SparkSession, path: str) -> DataFrame:
    return windows.product_rank_in_category(load_star(spark, path))


def product_contribution(spark: SparkSession, path: str) -> DataFrame:
    return windows.product_contribution(load_star(spark, path))


def purchase_intervals(spark: SparkSession, path: str) -> DataFrame:
    return windows.purchase_intervals(load_star(spark, path))


def spending_quartiles(spark: SparkSession, path: str) -> DataFrame:
    return windows.spending_quartiles(load_star(spark, path).fact)


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return leaderboards.top_customers(load_star(spark, path).fact)


def category_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    return leaderboards.category_leaderboard(load_star(spark, path))


def growth_series(spark: SparkSession, path: str) -> DataFrame:
    return leaderboards.growth_series(load_star(spark, path))


def enriched_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return joins.enrich_star(load_star(spark, path))


def strict_star_join(spark: SparkSession, path: str) -> DataFrame:
    return joins.strict_star_join(load_star(spark, path))


def _read_once(star: Star) -> Star:
    """The star with the few columns of the current fact that recommendations use, written out: several branches read them."""
    columns = ("customer_key", "product_key", "category_key", "date_key", "quantity", "net_amount", "profit_amount")
    return star.with_fact(reliable_checkpoint(star.fact.select(*columns)))


def _bought_once(spark: SparkSession, path: str) -> DataFrame:
    """Who bought which product when, on current lines, written out: anchors and other products are read apart."""
    return reliable_checkpoint(load_star(spark, path).fact.select("customer_key", "product_key", "date_key"))


def anchor_category(spark: SparkSession, path: str) -> DataFrame:
    return recommend.anchor_category(load_star(spark, path), ANCHOR)


def cross_sell(spark: SparkSession, path: str) -> DataFrame:
    return recommend.cross_sell(_bought_once(spark, path), ANCHOR)


def cross_sell_lookback(spark: SparkSession, path: str) -> DataFrame:
    return recommend.cross_sell_lookback(_bought_once(spark, path), ANCHOR, LOOKBACK_AS_OF, LOOKBACK_MONTHS)


def product_metrics(spark: SparkSession, path: str) -> DataFrame:
    return recommend.public_metrics(recommend.product_metrics(load_star(spark, path)))


def recommendation_scores(spark: SparkSession, path: str) -> DataFrame:
    return recommend.recommendation_scores(_read_once(load_star(spark, path)), ANCHOR, RECENT_SINCE)


def recommend_products(spark: SparkSession, path: str) -> DataFrame:
    return recommend.recommend_products(_read_once(load_star(spark, path)), ANCHOR, RECENT_SINCE, TOP_K)


def recommend_for_anchors(spark: SparkSession, path: str) -> DataFrame:
    return recommend.recommend_for_anchors(load_star(spark, path), RECENT_SINCE, TOP_K)


def _raw_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, path, name) for name in PRIMARY_KEYS}


def primary_key_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_keys(_raw_tables(spark, path))


def not_null_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_not_null(_raw_tables(spark, path))


def foreign_key_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_keys(load_star(spark, path))


def column_bound_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_column_bounds(_raw_tables(spark, path))


def quarantined_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return quality.quarantined_order_lines(load_star(spark, path))


def fact_repeat_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.fact_repeat_report(read_table(spark, path, "fact_order_line"))


def late_line_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.late_line_report(read_table(spark, path, "fact_order_line"))


def financials_audit(spark: SparkSession, path: str) -> DataFrame:
    return quality.financials_audit(load_star(spark, path).fact)


def price_order_lines(spark: SparkSession, path: str) -> DataFrame:
    star = load_star(spark, path)
    return warehouse.price_lines(star.fact, star.price_rules)


def line_financials(spark: SparkSession, path: str) -> DataFrame:
    star = load_star(spark, path)
    return warehouse.line_financials(star.fact, star.price_rules)


def calendar_audit(spark: SparkSession, path: str) -> DataFrame:
    star = load_star(spark, path)
    return quality.calendar_audit(star.fact, star.date)


def price_rule_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return warehouse.price_rule_conflicts(read_table(spark, path, "price_rules"))


def customer_surrogate_keys(spark: SparkSession, path: str) -> DataFrame:
    return warehouse.customer_surrogate_keys(read_table(spark, path, "dim_customer"))


def conform_customer_dimension(spark: SparkSession, path: str) -> DataFrame:
    return warehouse.conform_customer_dimension(read_table(spark, path, "dim_customer"))


def repeat_rate_by_quarter(spark: SparkSession, path: str) -> DataFrame:
    return analytics.repeat_rate_by_quarter(load_star(spark, path))


def new_vs_returning_revenue(spark: SparkSession, path: str) -> DataFrame:
    return analytics.new_vs_returning_revenue(load_star(spark, path))


def customer_segment_revenue(spark: SparkSession, path: str) -> DataFrame:
    return analytics.customer_segment_revenue(load_star(spark, path))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return analytics.cohort_retention(load_star(spark, path))


def payment_shipping_mix(spark: SparkSession, path: str) -> DataFrame:
    return analytics.payment_shipping_mix(load_star(spark, path))


def revenue_rollup(spark: SparkSession, path: str) -> DataFrame:
    return analytics.revenue_rollup(load_star(spark, path))


def monthly_category_growth(spark: SparkSession, path: str) -> DataFrame:
    return analytics.monthly_category_growth(load_star(spark, path))


def customer_360(spark: SparkSession, path: str) -> DataFrame:
    return analytics.customer_360(load_star(spark, path))


def product_360(spark: SparkSession, path: str) -> DataFrame:
    return analytics.product_360(load_star(spark, path))


def approx_daily_distinct_customers(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_daily_distinct_customers(load_star(spark, path).fact)


def approx_monthly_active_customers(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_monthly_active_customers(load_star(spark, path).fact)


def approx_basket_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_basket_value_quantiles(load_star(spark, path).fact)


def approx_spending_tier_bounds(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_spending_tier_bounds(load_star(spark, path).fact)


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_top_products(load_star(spark, path).fact)


def product_affinity_components(spark: SparkSession, path: str) -> DataFrame:
    return graph.product_affinity_components(load_star(spark, path).fact)


def kpi_mart_publish(spark: SparkSession, path: str) -> DataFrame:
    """Publish the five marts of the tables in ``path``. Each run overwrites those of the run before."""
    folder = f"{checkpoint_root(spark)}/kpi_marts/{zlib.crc32(path.encode()):08x}"
    return marts.publish_marts(load_star(spark, path), folder)


def mart_readback(spark: SparkSession, path: str) -> DataFrame:
    folder = new_run_folder(spark, "kpi_marts")
    marts.publish_marts(load_star(spark, path), folder)
    return marts.mart_readback(spark, folder)


def mart_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return marts.mart_reconciliation(load_star(spark, path))


def _fresh_database(spark: SparkSession, job: str) -> str:
    folder = new_run_folder(spark, job)
    name = f"{job}_{folder.rsplit('/', 1)[-1][:12]}"
    build.create_database(spark, name, folder)
    return name


def warehouse_build(spark: SparkSession, path: str) -> DataFrame:
    """Build the typed warehouse into a fresh database located in the shared checkpoint folder."""
    raw = load_star(spark, path, current=False)
    return build.build_warehouse(raw, _fresh_database(spark, "warehouse"))


def star_reset(spark: SparkSession, path: str) -> DataFrame:
    """Build the warehouse, then empty its seven tables (fact first) and report the counts."""
    raw = load_star(spark, path, current=False)
    database = _fresh_database(spark, "warehouse")
    build.build_warehouse(raw, database)
    return build.reset_warehouse(spark, database, drop=False)


RETAINED_SINCE = dt.date(2023, 1, 1)


def customer_data_retention(spark: SparkSession, path: str) -> DataFrame:
    """Store the customers in a fresh database, erase long-inactive persons there, and return the stored table."""
    star = load_star(spark, path)
    table = f"`{_fresh_database(spark, 'retention')}`.`dim_customer`"
    folder = new_run_folder(spark, "customers")
    star.customer.write.option("path", f"{folder}/loaded").saveAsTable(table)
    retention.enforce_retention(table, star.fact, RETAINED_SINCE, f"{folder}/retained")
    return spark.table(table)


FORECAST_CUTOFF = "2024-07-01"


def _cutoff():
    return dt.date.fromisoformat(FORECAST_CUTOFF)


def repeat_purchase_propensity(spark: SparkSession, path: str) -> DataFrame:
    return models.repeat_purchase_propensity(load_star(spark, path).fact, _cutoff())


def clv_forecast(spark: SparkSession, path: str) -> DataFrame:
    return models.clv_forecast(load_star(spark, path).fact, _cutoff())


def customer_kmeans_segments(spark: SparkSession, path: str) -> DataFrame:
    return models.customer_kmeans_segments(load_star(spark, path).fact)


def demand_forecast_daily(spark: SparkSession, path: str) -> DataFrame:
    star = load_star(spark, path)
    daily = kpis.daily_revenue(star).select("full_date", F.col("daily_revenue").alias("revenue"))
    return models.demand_forecast_daily(daily)


def basket_size_distribution(spark: SparkSession, path: str) -> DataFrame:
    return analytics.basket_size_distribution(load_star(spark, path).fact)


def revenue_restatement(spark: SparkSession, path: str) -> DataFrame:
    changes = restatement.revenue_restatement(read_table(spark, path, "fact_order_line"), read_table(spark, path, "dim_date"))
    return typed(changes, "year int, month int, as_of_month int, lines bigint, revenue decimal(25,2), revenue_change decimal(25,2)")


def basket_association_rules(spark: SparkSession, path: str) -> DataFrame:
    return baskets.basket_association_rules(load_star(spark, path).fact)


def product_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    return models.product_demand_forecast(load_star(spark, path).fact, _cutoff())


def recommendation_backtest(spark: SparkSession, path: str) -> DataFrame:
    return recommend.recommendation_backtest(_read_once(load_star(spark, path)), int(FORECAST_CUTOFF.replace("-", "")), RECENT_SINCE, TOP_K)


def als_product_recommendations(spark: SparkSession, path: str) -> DataFrame:
    star = load_star(spark, path)
    return factors.als_product_recommendations(star.fact, star.product, TOP_K)


def time_to_second_purchase(spark: SparkSession, path: str) -> DataFrame:
    return journeys.time_to_second_purchase(kpis.customer_purchase_dates(load_star(spark, path)))


def frequent_purchase_sequences(spark: SparkSession, path: str) -> DataFrame:
    return journeys.frequent_purchase_sequences(load_star(spark, path).fact)


def category_audience_overlap(spark: SparkSession, path: str) -> DataFrame:
    star = load_star(spark, path)
    return approx.category_audience_overlap(star.fact, star.category)


def revenue_growth_drivers(spark: SparkSession, path: str) -> DataFrame:
    return analytics.revenue_growth_drivers(load_star(spark, path))
