"""Constraint checks as Spark jobs.

Parquet tables enforce no primary key, NOT NULL or foreign key, so each
constraint of the warehouse schema is checked explicitly and every
violation is reported rather than silently dropped.  Each check aggregates
first (one row per key value) and compares afterwards, so its output is
small even when the violations are many.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martforge.functions.dates import date_dimension, key_to_date, utc_date
from martforge.schema import (
    DIMENSIONS,
    FOREIGN_KEYS,
    NOT_NULL_COLUMNS,
    NUMERIC_DIGITS,
    PRIMARY_KEYS,
    REQUIRED_LABEL,
    TEXT_LENGTHS,
    Star,
)
from martforge.sources.workspace import reliable_checkpoint

LATE_AFTER_DAYS = 2
COST_RATIO = "0.6"
#: As many failing keys are sent to every task, at most; more are joined by a shuffle.
SENT_KEYS = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or repeated: table_name, key_value, row_count."""
    out = []
    for name, key in PRIMARY_KEYS.items():
        counts = tables[name].groupBy(key).agg(F.count("*").alias("row_count"))
        out.append(
            counts.filter(F.col(key).isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                "row_count",
            )
        )
    return _union(out)


def _is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each NOT NULL column (the empty string counts as NULL)."""
    out = []
    for name, cols in NOT_NULL_COLUMNS.items():
        df = tables[name]
        counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(c) for c in cols])
        out.append(
            counts.unpivot([], list(cols), "column_name", "violations").select(
                F.lit(name).alias("table_name"), "column_name", F.col("violations").cast("bigint")
            )
        )
    return _union(out)


def check_foreign_keys(star: Star) -> DataFrame:
    """Non-NULL fact key values missing from their dimension: constraint_name, key_value, row_count."""
    names = [constraint for constraint, _, _ in FOREIGN_KEYS]
    # The six keys of a line become rows of one frame, so the fact is read and de-duplicated once.
    used = (
        star.fact.select(*[F.col(key).cast("bigint").alias(constraint) for constraint, key, _ in FOREIGN_KEYS])
        .unpivot([], names, "constraint_name", "key_value")
        .filter(F.col("key_value").isNotNull())
        .groupBy("constraint_name", "key_value")
        .agg(F.count("*").alias("row_count"))
    )
    known = _union([
        star.table(dim).select(F.lit(constraint).alias("constraint_name"), F.col(key).cast("bigint").alias("key_value"))
        for constraint, key, dim in FOREIGN_KEYS
    ])
    return used.join(known, ["constraint_name", "key_value"], "left_anti")


def check_column_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer (in characters) or wider (in digits) than declared, one row per column."""
    out = []
    for name, specs in TEXT_LENGTHS.items():
        df = tables[name]
        counts = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in specs])
        out.append(_bounds_rows(counts, name, [c for c, _ in specs]))
    for name, specs in NUMERIC_DIGITS.items():
        df = tables[name]
        counts = df.agg(*[F.count_if(F.abs(F.col(c)) >= F.lit(10**n)).alias(c) for c, n in specs])
        out.append(_bounds_rows(counts, name, [c for c, _ in specs]))
    return _union(out)


def _bounds_rows(counts: DataFrame, name: str, cols: list[str]) -> DataFrame:
    return counts.unpivot([], cols, "column_name", "violations").select(
        F.lit(name).alias("table_name"), "column_name", F.col("violations").cast("bigint")
    )


def dimension_rejects(df: DataFrame, table: str) -> DataFrame:
    """Rows of one dimension the load rejects, each with its first failing rule as ``reason``.

    Rules in order: key NULL; key repeated (every row holding it); required
    label NULL or blank after trimming; a text value over its declared
    length.
    """
    key = PRIMARY_KEYS[table]
    label = REQUIRED_LABEL[table]
    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    flagged = df.join(counts, df[key].eqNullSafe(counts[key]), "left").select(df["*"], counts["_rows"])
    label_col = F.col(label)
    if isinstance(df.schema[label].dataType, StringType):
        blank = label_col.isNull() | (F.trim(label_col) == "")
    else:
        blank = label_col.isNull()
    too_long = [F.length(c) > n for c, n in TEXT_LENGTHS.get(table, ())]
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col("_rows") > 1, F.lit("duplicate_key"))
        .when(blank, F.lit(f"missing_{label}"))
    )
    for (c, n), cond in zip(TEXT_LENGTHS.get(table, ()), too_long):
        reason = reason.when(cond, F.lit(f"too_long_{c}"))
    return flagged.withColumn("reason", reason).drop("_rows")


def accepted_dimensions(star: Star) -> dict[str, DataFrame]:
    """Each dimension without its rejected rows (and their reason column)."""
    return {
        t: dimension_rejects(star.table(t), t).filter(F.col("reason").isNull()).drop("reason") for t in DIMENSIONS
    }


def failing_keys(fact: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """key_name and key_value of the keys that lines use and no accepted dimension row has."""
    names = [key for _, key, _ in FOREIGN_KEYS]
    used = (
        fact.select(*[F.col(key).cast("bigint").alias(key) for key in names])
        .unpivot([], names, "key_name", "key_value")
        .filter(F.col("key_value").isNotNull())
        .distinct()
    )
    known = _union([
        accepted[dim].select(F.lit(key).alias("key_name"), F.col(key).cast("bigint").alias("key_value"))
        for _, key, dim in FOREIGN_KEYS
    ])
    return used.join(known, ["key_name", "key_value"], "left_anti")


def fact_rejects(fact: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Fact lines with ``reason`` = the first of the six keys that is NULL or not accepted, and ``key_value``.

    Lines meet the few keys that fail, not all accepted ones: a customer with
    a large share of the lines would bring them all to one task.
    """
    failing = reliable_checkpoint(failing_keys(fact, accepted))
    few = failing.count() <= SENT_KEYS
    out = fact
    flags = []
    for i, (_, key, _) in enumerate(FOREIGN_KEYS):
        bad = failing.filter(F.col("key_name") == key).select(F.col("key_value").alias(f"_k{i}"), F.lit(True).alias(f"_bad{i}"))
        out = out.join(F.broadcast(bad) if few else bad, F.col(key) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
        flags.append((key, F.col(key).isNull() | F.col(f"_bad{i}").isNotNull()))
    reason = F.lit(None).cast("string")
    value = F.lit(None).cast("bigint")
    for key, bad in reversed(flags):
        reason = F.when(bad, F.lit(key)).otherwise(reason)
        value = F.when(bad, F.col(key).cast("bigint")).otherwise(value)
    return out.withColumn("reason", reason).withColumn("key_value", value).drop(
        *[f"_bad{i}" for i in range(len(FOREIGN_KEYS))]
    )


def quarantined_order_lines(star: Star) -> DataFrame:
    """Current lines the load rejects: order_line_key, reason (first failing key), key_value."""
    rejects = fact_rejects(star.fact, accepted_dimensions(star))
    return rejects.filter(F.col("reason").isNotNull()).select("order_line_key", "reason", "key_value")


def fact_repeat_report(raw_fact: DataFrame) -> DataFrame:
    """Order lines with more than one raw row: versions, exact copies, first and last arrival."""
    return (
        raw_fact.groupBy("order_line_key")
        .agg(
            F.count("*").alias("_rows"),
            F.countDistinct("loaded_at").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("_rows") > 1)
        .select(
            "order_line_key",
            "versions",
            (F.col("_rows") - F.col("versions")).alias("copies"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def late_line_report(raw_fact: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per real order date: raw rows, rows arriving more than ``late_after_days`` days late, longest delay."""
    delay = F.datediff(utc_date("loaded_at"), key_to_date("date_key"))
    return (
        raw_fact.select("date_key", delay.alias("_delay"))
        .filter(F.col("_delay").isNotNull())
        .groupBy("date_key")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def financials_audit(fact: DataFrame, cost_ratio: str = COST_RATIO) -> DataFrame:
    """One row per line and broken money rule: order_line_key, rule, stored_amount, expected_amount.

    Rules: net = gross - discount; cost = round(gross x ratio, 2); profit =
    net - cost.  A rule naming a NULL amount is not checked.  The three
    rules are evaluated in one pass and exploded, not three scans.
    """
    from decimal import Decimal

    g, d, n, c, p = (F.col(x) for x in ("gross_amount", "discount_amount", "net_amount", "cost_amount", "profit_amount"))
    rules = [
        ("net", n, g - d),
        ("cost", c, F.round(g * F.lit(Decimal(cost_ratio)), 2)),
        ("profit", p, n - c),
    ]
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                stored.cast("decimal(15,2)").alias("stored_amount"),
                expected.cast("decimal(25,2)").alias("expected_amount"),
            )
            for name, stored, expected in rules
        ]
    )
    return (
        fact.select("order_line_key", F.explode(checks).alias("_c"))
        .select("order_line_key", "_c.*")
        .filter(F.col("stored_amount") != F.col("expected_amount"))
    )


def calendar_audit(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per day that the order lines span: the day's attributes, its lines, and how the calendar has it.

    ``status`` is ``missing``, ``different`` or ``same``. Keys that are no
    real dates do not widen the span.
    """
    # One row for each date; both the span and the result need them.
    lines = reliable_checkpoint(fact.groupBy("date_key").agg(F.count("*").alias("order_lines")))
    first, last = lines.agg(F.min(key_to_date("date_key")), F.max(key_to_date("date_key"))).first()
    days = date_dimension(fact.sparkSession, first or "2000-01-01", (last - first).days + 1 if first else 0)
    stored = calendar.select("date_key", F.struct(*days.columns[1:]).alias("_stored"))
    same = F.struct(*days.columns[1:]).eqNullSafe(F.col("_stored"))
    status = F.when(F.isnull("_stored"), "missing").when(same, "same").otherwise("different")
    return days.join(lines, "date_key", "left").join(stored, "date_key", "left").select(
        *days.columns, F.coalesce("order_lines", F.lit(0)).alias("order_lines"), status.alias("status")
    )
