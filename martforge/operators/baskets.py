"""Association rules: products that customers put into one basket."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.workspace import reliable_checkpoint

MIN_BASKETS = 10
MIN_SHARE_PER_MILLE = 1
MIN_CONFIDENCE = 0.1


def basket_association_rules(
    fact: DataFrame, min_baskets: int = MIN_BASKETS, min_per_mille: int = MIN_SHARE_PER_MILLE, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules "who buys the antecedent also buys the consequent" with baskets, confidence and lift.

    A basket is all lines of one customer on one day. Sets of products of any
    size count if ``min_baskets`` baskets and ``min_per_mille`` of all baskets
    hold them. ``antecedent`` lists product keys in ascending order, joined by
    commas.

    Products that are too rare for any set go before baskets are gathered.
    What is left of a basket, the guest account's included, is then at most
    every frequent product. These are at most 1,000 / ``min_per_mille`` times
    the mean basket size, however large the catalogue.
    """
    bought = reliable_checkpoint(fact.select("customer_key", "date_key", "product_key").distinct())
    total = bought.select("customer_key", "date_key").distinct().count()
    needed = max(min_baskets, -(-total * min_per_mille // 1000))
    frequent = bought.groupBy("product_key").count().where(F.col("count") >= needed)
    kept = bought.join(frequent, "product_key", "left_semi")
    baskets = kept.groupBy("customer_key", "date_key").agg(F.collect_list("product_key").alias("items")).where(F.size("items") > 1)
    baskets = reliable_checkpoint(baskets.select("items"))
    held = baskets.count()
    columns = "antecedent string, consequent bigint, baskets bigint, confidence double, lift double"
    if held < needed:
        return fact.sparkSession.createDataFrame([], columns)
    # Half a basket less than needed, so that rounding can't move the threshold.
    sets = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / held).fit(baskets).freqItemsets
    sets = reliable_checkpoint(sets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")))
    # Single products are also bought alone, in baskets that the sets don't need.
    single = frequent.select(F.array("product_key").alias("items"), F.col("count").alias("baskets"))
    known = sets.unionByName(single).select(F.col("items").alias("others"), F.col("baskets").alias("with_others"))
    rules = sets.select("items", "baskets", F.explode("items").alias("consequent")).withColumn("others", F.array_remove("items", F.col("consequent")))
    confidence = F.col("baskets") / F.col("with_others")
    return (
        rules.join(known, "others")
        .join(frequent, rules["consequent"] == frequent["product_key"])
        .where(confidence >= min_confidence)
        .select(
            F.array_join(F.col("others").cast("array<string>"), ",").alias("antecedent"),
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (confidence / (F.col("count") / total)).alias("lift"),
        )
    )
