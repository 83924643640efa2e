"""Declared types of the raw star tables, the marts, and the ``Star`` bundle."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Column types of each raw table as the loads deliver it.
RAW_DDL: dict[str, str] = {
    "dim_date": (
        "date_key int, full_date date, day int, month int, month_name string, "
        "quarter int, year int, week_number int"
    ),
    "dim_customer": (
        "customer_key bigint, customer_id string, gender string, age_group string, "
        "city string, region string, registration_date date, customer_segment string"
    ),
    "dim_product": (
        "product_key bigint, product_id string, product_name string, brand string, "
        "subcategory string, launch_date date"
    ),
    "dim_category": (
        "category_key bigint, category_name string, parent_category string, seasonal_flag string"
    ),
    "dim_payment": "payment_key bigint, payment_method string",
    "dim_shipping": "shipping_key bigint, shipping_type string, delivery_days int",
    "price_rules": "product_key bigint, category_key bigint, unit_price decimal(15,2)",
    "fact_order_line": (
        "order_line_key bigint, date_key int, customer_key bigint, product_key bigint, "
        "category_key bigint, payment_key bigint, shipping_key bigint, quantity bigint, "
        "gross_amount decimal(15,2), discount_amount decimal(15,2), net_amount decimal(15,2), "
        "cost_amount decimal(15,2), profit_amount decimal(15,2), loaded_at timestamp"
    ),
}

DIMENSIONS = (
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_category",
    "dim_payment",
    "dim_shipping",
)

# Primary key of each warehouse table.
PRIMARY_KEYS: dict[str, str] = {
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_category": "category_key",
    "dim_payment": "payment_key",
    "dim_shipping": "shipping_key",
    "fact_order_line": "order_line_key",
}

# The fact's six foreign keys, in the order the load checks them.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("fk_fact_date", "date_key", "dim_date"),
    ("fk_fact_customer", "customer_key", "dim_customer"),
    ("fk_fact_product", "product_key", "dim_product"),
    ("fk_fact_category", "category_key", "dim_category"),
    ("fk_fact_payment", "payment_key", "dim_payment"),
    ("fk_fact_shipping", "shipping_key", "dim_shipping"),
)

# NOT NULL columns of the warehouse schema (primary keys included).
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_key", "full_date"),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_category": ("category_key", "category_name"),
    "dim_payment": ("payment_key", "payment_method"),
    "dim_shipping": ("shipping_key", "shipping_type"),
    "fact_order_line": (
        "order_line_key",
        "date_key",
        "customer_key",
        "product_key",
        "category_key",
        "payment_key",
        "shipping_key",
        "quantity",
    ),
}

# The required descriptive column of each dimension, checked non-blank on load.
REQUIRED_LABEL: dict[str, str] = {
    "dim_date": "full_date",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_category": "category_name",
    "dim_payment": "payment_method",
    "dim_shipping": "shipping_type",
}

# Declared text lengths in characters of the warehouse schema.
TEXT_LENGTHS: dict[str, tuple[tuple[str, int], ...]] = {
    "dim_date": (("month_name", 20),),
    "dim_customer": (
        ("customer_id", 50),
        ("gender", 10),
        ("age_group", 20),
        ("city", 100),
        ("region", 100),
        ("customer_segment", 50),
    ),
    "dim_product": (
        ("product_id", 50),
        ("product_name", 255),
        ("brand", 100),
        ("subcategory", 100),
    ),
    "dim_category": (
        ("category_name", 100),
        ("parent_category", 100),
        ("seasonal_flag", 1),
    ),
    "dim_payment": (("payment_method", 50),),
    "dim_shipping": (("shipping_type", 50),),
}

# Declared numeric precision (total digits) of whole-number measures.
NUMERIC_DIGITS: dict[str, tuple[tuple[str, int], ...]] = {
    "fact_order_line": (("quantity", 10),),
}

# Published KPI marts: column types as written to and read back from CSV.
MART_DDL: dict[str, str] = {
    "overall_kpis": (
        "total_revenue decimal(25,2), gross_profit decimal(25,2), "
        "profit_margin_pct decimal(10,2), aov decimal(25,2), "
        "repeat_purchase_rate_pct decimal(10,2)"
    ),
    "customer_clv": "customer_key bigint, clv decimal(25,2), total_orders bigint",
    "daily_kpis": "full_date date, daily_revenue decimal(25,2)",
    "category_kpis": (
        "category_name string, total_revenue decimal(25,2), "
        "total_profit decimal(25,2), profit_margin_pct decimal(10,2)"
    ),
    "monthly_growth": (
        "year int, month int, month_name string, curr_rev decimal(25,2), "
        "prev_rev decimal(25,2), mom_growth_pct decimal(10,2)"
    ),
}

# The revenue column of each mart; all of them add up to the fact's revenue.
MART_REVENUE_COLUMN: dict[str, str] = {
    "overall_kpis": "total_revenue",
    "customer_clv": "clv",
    "daily_kpis": "daily_revenue",
    "category_kpis": "total_revenue",
    "monthly_growth": "curr_rev",
}


def struct_type(ddl: str) -> StructType:
    """Parse a ``name type, ...`` column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


@dataclass(frozen=True)
class Star:
    """The seven warehouse tables (and the catalogue price rules) as lazy frames."""

    date: DataFrame
    customer: DataFrame
    product: DataFrame
    category: DataFrame
    payment: DataFrame
    shipping: DataFrame
    fact: DataFrame
    price_rules: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        """Frame of a table by its warehouse name, e.g. ``dim_date``."""
        attr = {
            "dim_date": "date",
            "dim_customer": "customer",
            "dim_product": "product",
            "dim_category": "category",
            "dim_payment": "payment",
            "dim_shipping": "shipping",
            "fact_order_line": "fact",
            "price_rules": "price_rules",
        }[name]
        return getattr(self, attr)

    def with_fact(self, fact: DataFrame) -> "Star":
        return replace(self, fact=fact)
