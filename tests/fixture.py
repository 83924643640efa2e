"""A hand-made nine-line star with known answers, plus version noise.

Made up for the tests: products 1 Alpha, 2 Beta, 3 Gamma, 4 Gamma (a
namesake), 5 Delta, 6 Idle (never sold); categories 1 A, 2 B, 3 C;
customers 1-6 (6 never buys); calendar 2024.  Line 2 also arrives as an
older version with other amounts, and line 4 is re-sent as an exact copy,
so only current lines give the expected answers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martforge.functions.dates import date_dimension
from martforge.functions.versions import current_lines
from martforge.schema import RAW_DDL, Star

LINES = [
    # line, date_key, customer, product, category, qty, gross, discount, net, cost, profit
    (1, 20240105, 1, 1, 1, 1, "100", "0", "100", "60", "40"),
    (2, 20240105, 1, 2, 1, 2, "200", "20", "180", "120", "60"),
    (3, 20240107, 1, 1, 1, 1, "100", "10", "90", "60", "30"),
    (4, 20240107, 2, 3, 2, 3, "150", "0", "150", "90", "60"),
    (5, 20240131, 2, 1, 1, 1, "100", "10", "90", "60", "30"),
    (6, 20240201, 3, 4, 2, 2, "240", "0", "240", "144", "96"),
    (7, 20240410, 1, 2, 1, 1, "100", "0", "100", "60", "40"),
    (8, 20240410, 4, 5, 3, 1, "50", "50", "0", "30", "-30"),
    (9, 20240411, 5, 3, 2, 1, None, None, None, None, None),
]
T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def _dec(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def fact_rows(noise: bool = True):
    rows = []
    for i, r in enumerate(LINES):
        line, dk, c, p, k, q, *money = r
        rows.append((line, dk, c, p, k, 1, 1, q, *[_dec(m) for m in money], T0 + dt.timedelta(minutes=i)))
    if noise:
        # An older version of line 2 and an exact copy of line 4.
        rows.append((2, 20240105, 1, 2, 1, 1, 1, 5, _dec("999"), _dec("0"), _dec("999"), _dec("1"), _dec("998"), T0 - dt.timedelta(days=3)))
        rows.append(rows[3])
    return rows


def fixture_star(spark, noise: bool = True) -> Star:
    fact = spark.createDataFrame(fact_rows(noise), RAW_DDL["fact_order_line"])
    products = [(1, "P1", "Alpha"), (2, "P2", "Beta"), (3, "P3", "Gamma"), (4, "P4", "Gamma"), (5, "P5", "Delta"), (6, "P6", "Idle")]
    return Star(
        date=date_dimension(spark, "2024-01-01", 366),
        customer=spark.createDataFrame(
            [(i, f"C{i}", None, None, None, None, None, None) for i in range(1, 7)], RAW_DDL["dim_customer"]
        ),
        product=spark.createDataFrame([(k, sku, n, None, None, None) for k, sku, n in products], RAW_DDL["dim_product"]),
        category=spark.createDataFrame([(1, "A", None, "N"), (2, "B", None, "N"), (3, "C", None, "N")], RAW_DDL["dim_category"]),
        payment=spark.createDataFrame([(1, "card")], RAW_DDL["dim_payment"]),
        shipping=spark.createDataFrame([(1, "standard", 5)], RAW_DDL["dim_shipping"]),
        fact=current_lines(fact),
        price_rules=spark.createDataFrame([(1, 1, Decimal("100.00"))], RAW_DDL["price_rules"]),
    )
