"""Market basket analysis for product bundles: find items bought by the same users."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.joins import lookup_join
from eventlens.session import materialize
from eventlens.sources.events import IS_BUY
from eventlens.sources.tables import BEHAVIOR_EVENTS


def items_bought_together(
    spark: SparkSession,
    data_dir: str,
    *,
    min_buyers: int = 2,
    support_denominator: int = 10_000,
) -> DataFrame:
    """Return association rules, with confidence and lift, predicting each item of a frequent itemset from the rest.

    An itemset of any size is frequent if at least ``min_buyers`` users, and at least ``1 / support_denominator``
    of all buyers, bought every item in it.
    """
    buys_df = BEHAVIOR_EVENTS.read(spark, data_dir, "user_id", "item_id").filter(IS_BUY)
    purchases_df = materialize(
        buys_df.select("user_id", "item_id").distinct(), "purchases"
    )
    num_buyers = purchases_df.select("user_id").distinct().count()
    itemsets_df = _mine_frequent_itemsets(
        purchases_df, max(min_buyers, math.ceil(num_buyers / support_denominator))
    )

    rules_df = itemsets_df.filter("size(items) > 1").selectExpr(
        "explode(items) AS item_id", "items", "buyers"
    )
    rules_df = rules_df.withColumn("given", F.expr("array_remove(items, item_id)"))
    item_counts_df = itemsets_df.filter("size(items) = 1").selectExpr(
        "items[0] AS item_id", "buyers AS item_buyers"
    )
    return lookup_join(
        lookup_join(rules_df, itemsets_df.toDF("given", "given_buyers"), ["given"]),
        item_counts_df,
        ["item_id"],
    ).selectExpr(
        "array_join(CAST(given AS ARRAY<STRING>), ',') AS given_items",
        "item_id",
        "buyers",
        "buyers / given_buyers AS confidence",
        f"buyers / given_buyers / (item_buyers / {num_buyers}) AS lift",
    )


def _mine_frequent_itemsets(purchases_df: DataFrame, min_buyers: int) -> DataFrame:
    """Return frequent itemsets as ``items, buyers``, with ``items`` sorted in ascending order.

    Infrequent items are filtered out first to bound the basket size.
    """
    frequent_df = (
        purchases_df.groupBy("item_id").count().filter(f"count >= {min_buyers}")
    )
    baskets_df = (
        lookup_join(purchases_df, frequent_df, ["item_id"])
        .groupBy("user_id")
        .agg(F.expr("collect_list(item_id) AS items"))
    )
    baskets_df = materialize(baskets_df.select("items"), "baskets")
    num_baskets = baskets_df.count()
    if not num_baskets:
        return baskets_df.selectExpr("items", "bigint(NULL) AS buyers")
    # Spark converts minSupport to a count by rounding up, so subtract 0.5 to guard against floating-point error.
    num_partitions = int(
        purchases_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    model = FPGrowth(
        minSupport=(min_buyers - 0.5) / num_baskets, numPartitions=num_partitions
    ).fit(baskets_df)
    return materialize(
        model.freqItemsets.selectExpr("sort_array(items) AS items", "freq AS buyers"),
        "item-sets",
    )
