"""Item view analytics: counts, rankings, trends and navigation paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import (
    HOUR,
    MINUTE,
    SHOP_UTC_OFFSET,
    Windows,
    day_start,
    hour_end,
    epoch_to_utc_timestamp,
)
from eventlens.operators import windows as sliding
from eventlens.operators.ranking import (
    compute_changelog,
    leaderboards,
    rank_all,
    top_n,
    top_per_window,
)
from eventlens.operators.sequences import compute_funnel_depth, count_transitions
from eventlens.session import materialize
from eventlens.sources.events import IS_BUY, IS_CART, IS_VIEW, read_views
from eventlens.sources.tables import BEHAVIOR_EVENTS

ITEM_WINDOWS = Windows(HOUR, 5 * MINUTE)
TOP_N = 5

# The hot-item ranking as two SQL queries, each reading the temp view created by the previous step.
ITEM_COUNTS_QUERY = """
    SELECT ts - pmod(ts, {windows.step}) + ahead AS window_end, item_id, count(*) AS cnt
    FROM item_events LATERAL VIEW explode(sequence({windows.size}, 1, -{windows.step})) AS ahead
    WHERE behavior = 'pv' AND ahead > pmod(ts, {windows.step})
    GROUP BY ALL
"""
ITEM_RANKING_QUERY = """
    SELECT window_end, bigint(place) AS rank, item_id, cnt
    FROM (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS place FROM item_counts)
    WHERE place <= {top}
"""


def item_leaderboards(ranking: DataFrame) -> DataFrame:
    return leaderboards(ranking, "item_id", label="ItemId", rule_width=16)


def windowed_count(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: tuple[str, ...] = ("category_id", "behavior"),
    windows: Windows = Windows(25 * MINUTE, 10 * MINUTE),
) -> DataFrame:
    """Count behaviour events by the given keys and sliding window."""
    counts = sliding.windowed_count(
        BEHAVIOR_EVENTS.read(spark, data_dir, "ts"), keys, windows
    )
    return counts.selectExpr(f"window_end - {windows.size} AS window_start", "*")


def item_view_counts(
    spark: SparkSession, data_dir: str, *, windows: Windows = ITEM_WINDOWS
) -> DataFrame:
    """Count views per item and window."""
    return sliding.windowed_count(
        read_views(spark, data_dir, "item_id"), ["item_id"], windows
    )


def rank_in_window(
    spark: SparkSession, data_dir: str, *, windows: Windows = ITEM_WINDOWS
) -> DataFrame:
    """Rank all viewed items in each window by view count, without a top-N limit."""
    return rank_all(
        item_view_counts(spark, data_dir, windows=windows),
        ["window_end"],
        "cnt",
        "item_id",
    )


def hot_items(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = ITEM_WINDOWS,
    top: int = TOP_N,
) -> DataFrame:
    """Return the most viewed items in each window."""
    spans = sliding.build_count_spans(
        read_views(spark, data_dir, "item_id"), ["item_id"], windows
    )
    return top_per_window(
        sliding.sum_overlapping_spans(spans, ["item_id"], windows),
        windows,
        "cnt",
        "item_id",
        top,
    )


def hot_items_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = ITEM_WINDOWS,
    top: int = TOP_N,
) -> DataFrame:
    """Rank hot items in SQL, registering the temp views ``item_events``, ``item_counts`` and ``item_ranking``."""
    events = BEHAVIOR_EVENTS.read(spark, data_dir, "item_id", "ts")
    events.withColumn(
        "event_time", epoch_to_utc_timestamp("ts")
    ).createOrReplaceTempView("item_events")
    spark.sql(ITEM_COUNTS_QUERY.format(windows=windows)).createOrReplaceTempView(
        "item_counts"
    )
    spark.sql(ITEM_RANKING_QUERY.format(top=top)).createOrReplaceTempView(
        "item_ranking"
    )
    return spark.table("item_ranking")


def topn_report(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = ITEM_WINDOWS,
    top: int = TOP_N,
) -> DataFrame:
    """Format each window's hot items as a text leaderboard."""
    return item_leaderboards(hot_items(spark, data_dir, windows=windows, top=top))


def leaderboard_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = ITEM_WINDOWS,
    top: int = TOP_N,
) -> DataFrame:
    """Return the changelog of additions and retractions between the hot-item rankings of consecutive windows."""
    ranking = materialize(
        hot_items(spark, data_dir, windows=windows, top=top).drop("cnt"), "boards"
    )
    return compute_changelog(
        old=ranking.withColumn("window_end", ranking.window_end + windows.step),
        new=ranking,
    )


def hot_items_by_category(
    spark: SparkSession, data_dir: str, *, top: int = TOP_N
) -> DataFrame:
    """Return the most viewed items per category and hour, with their share of the category's views."""
    group_keys = ["window_end", "category_id"]
    views = read_views(spark, data_dir, "item_id", "category_id")
    counts = views.groupBy(hour_end(), "category_id", "item_id").agg(
        F.expr("count(*) AS cnt")
    )
    totals = counts.groupBy(*group_keys).agg(F.expr("sum(cnt) AS total"))
    ranking = top_n(counts, group_keys, "cnt", "item_id", top)
    return ranking.join(totals, group_keys).selectExpr(
        *ranking.columns, "cnt / total AS share"
    )


def hot_items_by_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = ITEM_WINDOWS,
    top: int = TOP_N,
) -> DataFrame:
    """Return each window's top items by distinct viewers, so page reloads cannot inflate the ranking."""
    views = read_views(spark, data_dir, "item_id", "user_id")
    spans = sliding.build_distinct_count_spans(
        views, ["item_id"], windows, "user_id", "visitors"
    )
    return top_per_window(
        sliding.sum_overlapping_spans(spans, ["item_id"], windows),
        windows,
        "visitors",
        "item_id",
        top,
    )


def trending_items(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = ITEM_WINDOWS,
    top: int = TOP_N,
) -> DataFrame:
    """Return each window's top items by increase in views over the preceding non-overlapping window."""
    if windows.size % windows.step:
        raise ValueError(f"No window ends where another starts in {windows}")
    spans = sliding.build_count_spans(
        read_views(spark, data_dir, "item_id"), ["item_id"], windows
    )
    comparison_spans = spans.selectExpr(
        "*", f"explode(array(0, {windows.size})) AS shift"
    ).selectExpr(
        "item_id",
        "first_end + shift AS first_end",
        "last_end + shift AS last_end",
        "IF(shift = 0, cnt, 0) AS cnt",
        "IF(shift = 0, 0, cnt) AS previous_cnt",
    )
    deltas = sliding.sum_overlapping_spans(
        comparison_spans, ["item_id"], windows
    ).selectExpr("*", "cnt - previous_cnt AS rise")
    return top_per_window(deltas.filter("rise > 0"), windows, "rise", "item_id", top)


def frequent_items_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    max_error: float = 0.001,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Find items with at least ``min_share`` of each day's views, using a fixed-size sketch.

    The estimation error is at most ``max_error`` times the day's views. There are no false negatives, and
    items with a share below ``min_share - max_error`` are never returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    # Sketch error is at most 3.5 / sketch_size. Split the error budget evenly between the sketch and the threshold.
    sketch_size = int(7 / max_error) + 1
    threshold = min_share - max_error / 2
    views_by_day = read_views(spark, data_dir, "item_id").groupBy(
        day_start("ts", utc_offset)
    )
    daily_top_k = views_by_day.agg(
        F.expr(
            f"approx_top_k(item_id, {int(1 / (min_share - max_error)) + 1}, {sketch_size}) AS leaders"
        ),
        F.expr("count(*) AS day_views"),
    )
    candidates = daily_top_k.selectExpr(
        "day_start", "inline(leaders) AS (item_id, estimate)", "day_views"
    )
    return candidates.filter(f"estimate >= {threshold}D * day_views")


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per item who reached each funnel step in order: view, add to cart, buy."""
    events = BEHAVIOR_EVENTS.read(spark, data_dir, "user_id", "item_id", "ts")
    depths = compute_funnel_depth(
        events, ["user_id", "item_id"], [IS_VIEW, IS_CART, IS_BUY]
    )
    return depths.groupBy("item_id").agg(
        F.expr("count(*) AS viewed"),
        F.expr("count_if(depth >= 2) AS carted"),
        F.expr("count_if(depth >= 3) AS bought"),
    )


def next_viewed_items(
    spark: SparkSession, data_dir: str, *, within: int = 30 * MINUTE, top: int = TOP_N
) -> DataFrame:
    """Return the items most often viewed immediately after each item."""
    transitions = count_transitions(
        read_views(spark, data_dir, "user_id", "item_id"),
        ["user_id"],
        "item_id",
        within,
    )
    return top_n(
        transitions.toDF("item_id", "next_item_id", "cnt"),
        ["item_id"],
        "cnt",
        "next_item_id",
        top,
    )
