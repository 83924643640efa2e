"""Co-purchase recommendations.

The score of candidate product p for anchor product a is

    round( 15  x freq(a, p)                         association (0 if none)
         + 25  x [cat(p) = cat(a) and cat(a) != 0]  category fit
         + 40  x avg_margin(p)                      profitability
         + 0.2 x total_sold(p)                      popularity
         + 10  x [last_sold_date(p) >= recent_since], 2)   recency

where freq(a, p) = sum over customers of (anchor lines) x (lines of p), dates
ignored.  The single-anchor path is linear in the lines: the anchor's buyers
are counted once and every other line adds its buyer's anchor count.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.money import pct_of_count
from martforge.functions.rownum import with_row_number
from martforge.operators.joins import product_by_key
from martforge.schema import Star
from martforge.sources.workspace import reliable_checkpoint

SCORE_TYPE = "decimal(38,18)"
#: Frames of so many rows at most are sent to every task; larger ones are joined by a shuffle.
SENT_ROWS = 10_000


@dataclass(frozen=True)
class Weights:
    """The five score weights."""

    association: Decimal = Decimal("15")
    category: Decimal = Decimal("25")
    margin: Decimal = Decimal("40")
    popularity: Decimal = Decimal("0.2")
    recency: Decimal = Decimal("10")


DEFAULT_WEIGHTS = Weights()


def anchor_category(star: Star, anchor: int) -> DataFrame:
    """At most one row: the anchor and the largest category key it sold under (0 if unsold)."""
    known = star.product.filter(F.col("product_key") == anchor).select("product_key").distinct()
    sold = star.fact.filter(F.col("product_key") == anchor).groupBy("product_key").agg(
        F.max("category_key").alias("category_key")
    )
    return known.join(sold, "product_key", "left").select(
        "product_key", F.coalesce("category_key", F.lit(0)).cast("bigint").alias("category_key")
    )


def cross_sell(fact: DataFrame, anchor: int, since_key: int | None = None) -> DataFrame:
    """freq and last_bought_together of every other product with the anchor, via shared customers.

    ``since_key`` (yyyymmdd) limits the *anchor* lines counted; the other
    product's lines are not limited.
    """
    anchor_lines = fact.filter(F.col("product_key") == anchor)
    if since_key is not None:
        anchor_lines = anchor_lines.filter(F.col("date_key") >= since_key)
    buyers = anchor_lines.groupBy("customer_key").agg(F.count("*").alias("_n_anchor"))
    others = fact.filter(F.col("product_key") != anchor).select("customer_key", "product_key", "date_key")
    return (
        others.join(buyers, "customer_key")
        .groupBy("product_key")
        .agg(
            F.sum("_n_anchor").cast("bigint").alias("freq"),
            F.max("date_key").cast("int").alias("last_bought_together"),
        )
    )


def cross_sell_lookback(fact: DataFrame, anchor: int, as_of: str, months: int = 12) -> DataFrame:
    """cross_sell counting only anchor lines dated on or after ``as_of`` minus ``months``."""
    return cross_sell(fact, anchor, months_before_key(as_of, months))


def months_before_key(as_of: str, months: int) -> int:
    """yyyymmdd of ``as_of`` minus ``months`` calendar months (day clamped to the month's end)."""
    d = dt.date.fromisoformat(as_of)
    total = d.year * 12 + d.month - 1 - months
    year, month = divmod(total, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return year * 10000 + (month + 1) * 100 + min(d.day, last)


def product_metrics(star: Star) -> DataFrame:
    """Per catalogue product: item_cat, avg_margin, total_sold, last_sold_date (zeros if unsold)."""
    ratio = F.try_divide(F.col("profit_amount"), F.when(F.col("net_amount") != 0, F.col("net_amount")))
    sold = star.fact.groupBy("product_key").agg(
        F.max("category_key").alias("item_cat"),
        F.avg(ratio).alias("_margin"),
        F.sum("quantity").alias("total_sold"),
        F.max("date_key").alias("last_sold_date"),
        F.sum("net_amount").alias("_revenue"),
    )
    products = product_by_key(star.product).select("product_key", "product_name")
    return products.join(sold, "product_key", "left").select(
        "product_key",
        "product_name",
        F.coalesce("item_cat", F.lit(0)).cast("bigint").alias("item_cat"),
        F.least(F.coalesce("_margin", F.lit(0)), F.lit(1)).alias("_margin_exact"),
        F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold"),
        F.coalesce("last_sold_date", F.lit(0)).cast("int").alias("last_sold_date"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(25,2)").alias("_revenue"),
    )


def public_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "product_key",
        "product_name",
        "item_cat",
        F.col("_margin_exact").cast("double").alias("avg_margin"),
        "total_sold",
        "last_sold_date",
    )


def _base_score(recent_since: int, w: Weights) -> Column:
    """Anchor-independent part of the score, in exact decimals."""
    return (
        F.lit(w.margin) * F.col("_margin_exact")
        + F.lit(w.popularity) * F.col("total_sold").cast("decimal(20,0)")
        + F.when(F.col("last_sold_date") >= recent_since, F.lit(w.recency)).otherwise(F.lit(Decimal(0)))
    ).cast(SCORE_TYPE)


def _final(freq: Column, fits: Column, base: Column, w: Weights) -> Column:
    raw = (
        F.lit(w.association) * F.coalesce(freq, F.lit(0)).cast("decimal(20,0)")
        + F.when(fits, F.lit(w.category)).otherwise(F.lit(Decimal(0)))
        + base
    )
    return F.round(raw.cast(SCORE_TYPE), 2).cast("double")


def recommendation_scores(
    star: Star, anchor: int, recent_since: int, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Every catalogue product except the anchor with its score; co-purchased or not."""
    metrics = product_metrics(star).filter(F.col("product_key") != anchor)
    freq = cross_sell(star.fact, anchor).select("product_key", "freq")
    # anchor_category has at most one row (a single filtered key).
    acat = F.broadcast(anchor_category(star, anchor).select(F.col("category_key").alias("_acat")))
    fits = (F.col("item_cat") == F.col("_acat")) & (F.col("_acat") != 0)
    scored = metrics.join(freq, "product_key", "left").join(acat, fits, "left")
    return scored.select(
        "product_key",
        "product_name",
        _final(F.col("freq"), F.col("_acat").isNotNull(), _base_score(recent_since, weights), weights).alias(
            "recommendation_score"
        ),
    )


def recommend_products(
    star: Star, anchor: int, recent_since: int, k: int = 4, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """The ``k`` best-scoring products for the anchor, ties by smaller product_key."""
    scores = recommendation_scores(star, anchor, recent_since, weights)
    return scores.orderBy(F.col("recommendation_score").desc(), F.col("product_key").asc()).limit(k)


def customer_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """customer_key, product_key and n, the lines of ``products`` that each customer bought; checkpointed."""
    known = fact.join(products.select("product_key"), "product_key", "left_semi")
    return reliable_checkpoint(known.groupBy("customer_key", "product_key").agg(F.count("*").alias("n")))


def co_purchases(anchors: DataFrame, others: DataFrame, chunk: int = 512) -> DataFrame:
    """freq(a, p) for every product a of ``anchors`` and p of ``others`` that share a customer.

    Both frames have the columns of :func:`customer_products`.  The anchors of
    a customer who has many are split into salted slices of about ``chunk``
    and the customer's other products are copied to each, so that the guest
    account, which buys nearly everything, spreads over many tasks.  Pairs are
    summed map-side before the shuffle on (anchor, product).
    """
    sizes = anchors.groupBy("customer_key").agg(F.ceil(F.count("*") / F.lit(chunk)).cast("int").alias("_slices"))
    # Anyone beyond the largest SENT_ROWS customers holds too small a share of all rows to need slices.
    largest = F.broadcast(sizes.filter(F.col("_slices") > 1).orderBy(F.col("_slices").desc(), "customer_key").limit(SENT_ROWS))
    slices = F.coalesce("_slices", F.lit(1))
    left = anchors.join(largest, "customer_key", "left").select(
        "customer_key",
        F.col("product_key").alias("anchor_key"),
        F.col("n").alias("n_a"),
        F.pmod(F.xxhash64("product_key"), slices).cast("int").alias("_slice"),
    )
    right = others.join(largest, "customer_key", "left").select(
        "customer_key",
        "product_key",
        F.col("n").alias("n_p"),
        F.explode(F.sequence(F.lit(0), slices - 1)).alias("_slice"),
    )
    return (
        left.join(right, ["customer_key", "_slice"])
        .filter(F.col("anchor_key") != F.col("product_key"))
        .groupBy("anchor_key", "product_key")
        .agg(F.sum(F.col("n_a") * F.col("n_p")).cast("bigint").alias("freq"))
    )


def _sent_if_few(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, which are ``most`` at most, marked to be sent to every task if that stays small."""
    return F.broadcast(rows) if most <= SENT_ROWS else rows


def _first_candidates(products: DataFrame, keep: int, w: Weights) -> DataFrame:
    """anchor_key, product_key, recommendation_score without association: the best overall and of the anchor's category."""
    cat_score = F.round(F.col("_base") + F.lit(w.category), 2)
    by_cat = Window.partitionBy("item_cat").orderBy(cat_score.desc(), F.col("product_key").asc())
    of_category = (
        products.filter(F.col("item_cat") != 0)
        .withColumn("_r", F.row_number().over(by_cat))
        .filter(F.col("_r") <= keep)
        .select(F.col("item_cat").alias("_acat"), "product_key", "item_cat", "_base")
    )
    # A list of ``keep`` rows, joined to every anchor as an array.
    overall = products.orderBy(F.round("_base", 2).desc(), F.col("product_key").asc()).limit(keep)
    listed = overall.agg(F.collect_list(F.struct("product_key", "item_cat", "_base"))).scalar()
    anchors = products.select(F.col("product_key").alias("anchor_key"), F.col("item_cat").alias("_acat"))
    columns = ["anchor_key", "_acat", "product_key", "item_cat", "_base"]
    both = anchors.join(of_category, "_acat").select(*columns).unionByName(
        anchors.select("anchor_key", "_acat", F.inline(listed)).select(*columns)
    )
    return _scored(both.withColumn("freq", F.lit(None).cast("bigint")), w)


def _scored(pairs: DataFrame, w: Weights) -> DataFrame:
    fits = (F.col("item_cat") == F.col("_acat")) & (F.col("_acat") != 0)
    score = _final(F.col("freq"), fits, F.col("_base"), w)
    return pairs.filter(F.col("anchor_key") != F.col("product_key")).select("anchor_key", "product_key", score.alias("recommendation_score"))


def recommend_for_anchors(
    star: Star, recent_since: int, k: int = 4, weights: Weights = DEFAULT_WEIGHTS, block: int = 64
) -> DataFrame:
    """Top ``k`` recommendations for every catalogue product as anchor.

    Counting all pairs of products grows much faster than the sales.  Here an
    anchor meets the strongest products first, ``block`` of them and then
    eight times as many each time, until no other can reach its top ``k``.
    By the Cauchy-Schwarz inequality freq(a, p) is at most |a| |p|, where |p|
    is the length of the vector of p's lines per customer.  Products are
    strong by that length or by the part of the score that no anchor changes,
    so the largest values among those left bound all their scores.  ``block``
    changes the work, never the result.

    Products bought by none of the anchor's customers are scored without a
    pair: only the best k + 1 overall and of the anchor's category can rank,
    as association and category terms are never negative.
    """
    metrics = product_metrics(star).withColumn("_base", _base_score(recent_since, weights))
    metrics = reliable_checkpoint(metrics.select("product_key", "product_name", "item_cat", "_base"))
    counts = customer_products(star.fact, metrics)
    lengths = counts.groupBy("product_key").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("_length"))
    products = metrics.join(lengths, "product_key", "left").fillna(0.0, ["_length"])
    for name in ("_length", "_base"):
        products = with_row_number(products, [F.col(name).desc(), F.col("product_key").asc()], f"_by{name}").drop("_rows")
    products = reliable_checkpoint(products.withColumn("_place", F.least("_by_length", "_by_base")))
    anchors = products.select(F.col("product_key").alias("anchor_key"), F.col("item_cat").alias("_acat"), F.col("_length").alias("_alen"))

    ranked = Window.partitionBy("anchor_key").orderBy(F.col("recommendation_score").desc(), F.col("product_key").asc())

    def top(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rec_rank", F.row_number().over(ranked).cast("int")).filter(F.col("rec_rank") <= k)

    best, unsettled, bought = _first_candidates(products, k + 1, weights), anchors, counts
    scored, upto = 0, block
    while True:
        # Each of the two orders has one product at a place.
        strong = _sent_if_few(products.filter((F.col("_place") > scored) & (F.col("_place") <= upto)), 2 * (upto - scored))
        pairs = co_purchases(bought, counts.join(strong, "product_key", "left_semi"))
        pairs = pairs.join(strong.select("product_key", "item_cat", "_base"), "product_key").join(unsettled, "anchor_key")
        # A candidate scored without its association earlier now has its full, higher score.
        merged = best.unionByName(top(_scored(pairs, weights)).drop("rec_rank")).groupBy("anchor_key", "product_key").agg(
            F.max("recommendation_score").alias("recommendation_score")
        )
        best = reliable_checkpoint(top(merged))
        length, base = products.filter(F.col("_place") > upto).agg(F.max("_length"), F.max("_base").cast("double")).first()
        if length is None:
            break
        # The slack covers rounding to cents and double arithmetic.
        limit = float(weights.association) * F.col("_alen") * length * (1 + 1e-9) + float(weights.category) + base + 0.02
        settled = best.join(anchors, "anchor_key").filter((F.col("rec_rank") == k) & (F.col("recommendation_score") > limit))
        unsettled = reliable_checkpoint(anchors.join(settled, "anchor_key", "left_anti"))
        left = unsettled.count()
        if not left:
            break
        unsettled = _sent_if_few(unsettled, left)
        bought = counts.join(unsettled.select(F.col("anchor_key").alias("product_key")), "product_key", "left_semi")
        best, scored, upto = best.drop("rec_rank"), upto, upto * 8
    return best.join(metrics, "product_key").select("anchor_key", "rec_rank", "product_key", "product_name", "recommendation_score")


def recommendation_backtest(star: Star, cutoff_key: int, recent_since: int, k: int = 4) -> DataFrame:
    """Whether the buyers of an anchor later bought what is recommended for it, more often than others did.

    Recommendations come from the lines before ``cutoff_key`` (yyyymmdd)
    alone. ``prospects`` are the customers who had bought the anchor but not
    the recommended product, ``converted`` those of them who bought it later.
    ``baseline_pct`` is the same share among all customers with a line before
    the cutoff.

    Customers who did **not** buy are counted as totals less overlaps: only
    customers who bought both products of a recommendation are joined, at most
    ``k`` rows for each product that a customer bought.
    """
    recommended = recommend_for_anchors(star.with_fact(star.fact.where(F.col("date_key") < cutoff_key)), recent_since, k)
    recommended = reliable_checkpoint(recommended.select("anchor_key", "rec_rank", "product_key"))
    earlier = F.col("date_key") < cutoff_key
    bought = reliable_checkpoint(star.fact.groupBy("customer_key", "product_key").agg(F.max(earlier).alias("before")))
    past = bought.where("before").select("customer_key", "product_key")
    known = reliable_checkpoint(past.select("customer_key").distinct())
    everyone = known.count()
    # Whoever bought before the cutoff is known; only customers with a later purchase are looked up.
    buyers = past.where("customer_key is not null").withColumn("before", F.lit(True))
    later = bought.where(~F.col("before")).join(known, "customer_key", "left_semi")
    totals = reliable_checkpoint(
        buyers.unionByName(later).groupBy("product_key").agg(
            F.count_if("before").alias("buyers"), F.count_if(~F.col("before")).alias("new_buyers")
        )
    )
    suggested = reliable_checkpoint(recommended.select("product_key").distinct())
    suggested = _sent_if_few(suggested, suggested.count())
    both = (
        recommended.join(past.withColumnRenamed("product_key", "anchor_key"), "anchor_key")
        .join(bought.join(suggested, "product_key", "left_semi"), ["customer_key", "product_key"])
        .groupBy("anchor_key", "product_key")
        .agg(F.count_if("before").alias("had"), F.count_if(~F.col("before")).alias("converted"))
    )
    anchors = totals.select(F.col("product_key").alias("anchor_key"), F.col("buyers").alias("anchor_buyers"))
    counted = recommended.join(anchors, "anchor_key", "left").join(totals, "product_key", "left").join(both, ["anchor_key", "product_key"], "left").fillna(0)
    return counted.withColumn("prospects", F.col("anchor_buyers") - F.col("had")).select(
        "anchor_key",
        "rec_rank",
        "product_key",
        "prospects",
        "converted",
        pct_of_count("converted", "prospects").alias("conversion_pct"),
        pct_of_count("new_buyers", everyone - F.col("buyers")).alias("baseline_pct"),
    )
