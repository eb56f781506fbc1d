"""Personalised item recommendations based on the categories each user browses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.models import CUTOFF_TS
from eventlens.operators.joins import lookup_join
from eventlens.operators.ordered import Ordered, count_before, next_non_null
from eventlens.operators.ranking import rank_all, top_n
from eventlens.plans.items import TOP_N
from eventlens.session import materialize
from eventlens.sources.events import read_views

# The ``shelf`` column holds a category id. These two sentinels are outside the range of real category ids.
_SITE_WIDE_CATEGORY = 1 << 32
_NO_CATEGORY = _SITE_WIDE_CATEGORY + 1


def item_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: int = CUTOFF_TS, top: int = TOP_N
) -> DataFrame:
    """Return the ``top`` highest-scoring unviewed items for every user with views before ``cutoff``.

    The model assumes a user picks a ``shelf`` (the whole site or a category they have browsed) in proportion
    to the items they have viewed in it, then picks an item in proportion to its viewer count. An item is scored
    by the higher of its category and site-wide probabilities. Each ``shelf`` contributes its first ``top`` unviewed
    items as candidates, which gives the exact top N without cross joining users with the catalogue.
    """
    views = read_views(spark, data_dir, "user_id", "item_id").filter(f"ts < {cutoff}")
    user_items = materialize(
        views.groupBy("user_id", "item_id").agg(
            F.expr("min(category_id) AS category_id")
        ),
        "seen",
    )
    rankings = materialize(_rank_items_by_popularity(user_items), "shelves")
    # Every item has exactly two ranks: one in its category and one site-wide.
    item_ranks = rankings.groupBy("item_id").agg(
        F.expr("collect_list(struct(shelf, rank)) AS places")
    )
    viewed_ranks = lookup_join(user_items, item_ranks, ["item_id"])
    viewed_ranks = materialize(
        viewed_ranks.selectExpr("user_id", "inline(places)"), "taken"
    )

    interests = viewed_ranks.groupBy("user_id", "shelf").agg(
        F.expr("count(*) AS interest")
    )
    unviewed_ranks = _find_first_unused_ranks(
        viewed_ranks.unionByName(
            interests.selectExpr("user_id", "shelf", "0L AS rank")
        ),
        top,
    )
    candidates = lookup_join(
        unviewed_ranks.join(interests, ["user_id", "shelf"]),
        rankings,
        ["shelf", "rank"],
    )
    scores = candidates.groupBy("user_id", "item_id").agg(
        F.expr("max(interest * share) AS score")
    )
    return top_n(scores, ["user_id"], "score", "item_id", top).drop("score")


def _rank_items_by_popularity(user_items: DataFrame) -> DataFrame:
    """Return ``shelf, rank, item_id, share``, ranking items by viewers in their most common category and site-wide."""
    category_counts = user_items.groupBy("item_id", "category_id").count()
    items = category_counts.groupBy("item_id").agg(
        F.expr("sum(count) AS viewers"),
        F.expr(
            "max_by(category_id, struct(count, category_id)) FILTER (WHERE category_id IS NOT NULL) AS category_id"
        ),
    )
    category_ids = (
        f"array(coalesce(category_id, {_NO_CATEGORY}), {_SITE_WIDE_CATEGORY})"
    )
    exploded = materialize(
        items.selectExpr(f"explode({category_ids}) AS shelf", "item_id", "viewers"),
        "placed",
    )
    totals = exploded.groupBy("shelf").agg(F.expr("sum(viewers) AS total"))
    ranked = lookup_join(
        rank_all(exploded, ["shelf"], "viewers", "item_id"), totals, ["shelf"]
    )
    return ranked.selectExpr("shelf", "rank", "item_id", "viewers / total AS share")


def _find_first_unused_ranks(used_ranks: DataFrame, limit: int) -> DataFrame:
    """Return the lowest ``limit`` unused ranks per user and ``shelf``. ``used_ranks`` must include rank 0 for each."""
    ordered = Ordered.by(used_ranks, ["user_id", "shelf"], ["rank"])
    gaps = ordered.scan(passed=count_before(), next_taken=next_non_null("rank")).rows
    bounded = gaps.withColumn(
        "last_free", F.expr(f"least(next_taken - 1, passed + {limit})")
    ).filter("rank < last_free")
    return bounded.selectExpr(
        "user_id", "shelf", "explode(sequence(rank + 1, last_free)) AS rank"
    )
