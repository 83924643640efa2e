"""Money and ratio arithmetic with the warehouse's rounding rules.

All amounts are ``decimal(15,2)``; sums are ``decimal(25,2)``.  Spark rounds
decimals half away from zero (``HALF_UP``), the rule the marts use.  Ratios
divide decimals directly (Spark keeps a wide scale), and an undefined ratio is
NULL through ``try_divide`` instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(25,2)"
PCT_TYPE = "decimal(10,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column, to: str = SUM_TYPE) -> Column:
    """Round to cents, halves away from zero, and cast to ``to``."""
    return F.round(col(c), 2).cast(to)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 x numerator / denominator`` to 2 places; NULL when the base is 0 or NULL."""
    den = col(denominator)
    ratio = F.try_divide(col(numerator) * F.lit(100), F.when(den != 0, den))
    return F.round(ratio, 2).cast(PCT_TYPE)


def pct_of_count(part: str | Column, whole: str | Column) -> Column:
    """Percentage of two counts to 2 places (exact decimal division)."""
    return pct(col(part).cast("decimal(20,0)"), col(whole).cast("decimal(20,0)"))


def mean2(total: str | Column, count: str | Column) -> Column:
    """Exact mean of a decimal sum over a count, rounded to cents.

    ``avg`` on decimals keeps only 4 extra digits, so rounding its result to 2
    places can round twice; dividing the sum by the count keeps 15 digits.
    """
    cnt = col(count)
    return F.round(F.try_divide(col(total), F.when(cnt > 0, cnt.cast("decimal(20,0)"))), 2).cast(SUM_TYPE)
