"""Site traffic metrics: page views and unique visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_position, salt
from eventlens.functions.times import (
    DAY,
    HOUR,
    HOURLY,
    SHOP_UTC_OFFSET,
    Windows,
    day_start,
    hour_end,
)
from eventlens.operators import windows as sliding
from eventlens.operators.distinct import count_set_bits
from eventlens.operators.ordered import Ordered, sum_before
from eventlens.plans.ads import CLICK_CAP, click_quota
from eventlens.sources.events import read_clicks, read_views

NUM_SALT_BUCKETS = 8


def page_views(
    spark: SparkSession, data_dir: str, *, windows: Windows = HOURLY
) -> DataFrame:
    """Count page views per window (hourly by default)."""
    return sliding.windowed_count(read_views(spark, data_dir), [], windows)


def page_views_salted(
    spark: SparkSession, data_dir: str, *, parts: int = NUM_SALT_BUCKETS
) -> DataFrame:
    """Count page views per hour using a salted two-stage aggregation."""
    partial_counts = (
        read_views(spark, data_dir).groupBy(hour_end(), salt("seq", parts)).count()
    )
    return partial_counts.groupBy("window_end").agg(F.expr("sum(count) AS cnt"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct visitors per hour."""
    return (
        read_views(spark, data_dir, "user_id")
        .groupBy(hour_end())
        .agg(F.expr("count(DISTINCT user_id) AS cnt"))
    )


def unique_visitors_bitmap(
    spark: SparkSession, data_dir: str, *, hashing: str = "digits"
) -> DataFrame:
    """Estimate distinct visitors per hour using a fixed-size bitmap. Hash collisions cause undercounting."""
    views = read_views(spark, data_dir, "user_id").select(hour_end(), "user_id")
    return count_set_bits(views, ["window_end"], bitmap_position("user_id", hashing))


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of distinct visitors at each page view, resetting every hour."""
    views = read_views(spark, data_dir, "user_id").select(
        hour_end(), "user_id", "ts", "seq", F.expr("true AS is_view")
    )
    # Insert a marker row just before each user's first view of the hour to avoid joining back on user_id.
    first_views = views.groupBy("window_end", "user_id").agg(
        F.expr("min(struct(ts, seq)) AS first")
    )
    markers = first_views.selectExpr("window_end", "first.*", "false AS is_view")
    timeline = views.drop("user_id").unionByName(markers)
    ordered = Ordered.by(
        timeline,
        ["window_end"],
        ["ts", "seq", "is_view"],
        row_id="seq",
        sample_from=views,
    )
    return (
        ordered.scan(cnt=sum_before("int(NOT is_view)"))
        .rows.filter("is_view")
        .select("seq", "window_end", "cnt")
    )


def rolling_unique_visitors(
    spark: SparkSession, data_dir: str, *, windows: Windows = Windows(DAY, HOUR)
) -> DataFrame:
    """Count page views and exact distinct visitors per window (by default 24 hours, sliding hourly)."""
    views = read_views(spark, data_dir, "user_id")
    spans = sliding.union_spans(
        sliding.build_count_spans(views, [], windows, views="count(*)"),
        sliding.build_distinct_count_spans(views, [], windows, "user_id", "visitors"),
    )
    return sliding.explode_windows(
        sliding.sum_overlapping_spans(spans, [], windows), windows
    )


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly dashboard metrics: views, visitors, distinct items viewed and the top item."""
    views = read_views(spark, data_dir).select(hour_end(), "user_id", "item_id")
    counts = views.groupingSets(
        [["window_end", "user_id"], ["window_end", "item_id"]], *views.columns
    ).agg(F.expr("count(*) AS cnt"), F.expr("grouping(user_id) = 0 AS is_user"))
    hourly_stats = counts.groupBy("window_end").agg(
        F.expr("sum(cnt) FILTER (WHERE is_user) AS views"),
        F.expr("count(user_id) AS visitors"),
        F.expr("count(item_id) AS viewed_items"),
        F.expr(
            "min(struct(-cnt AS descending, item_id, cnt)) FILTER (WHERE item_id IS NOT NULL) AS top"
        ),
    )
    return hourly_stats.selectExpr(
        "*", "top.item_id AS top_item_id", "top.cnt / views AS top_item_share"
    ).drop("top")


def visitor_retention(
    spark: SparkSession, data_dir: str, *, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first-seen day."""
    visits = (
        read_views(spark, data_dir, "user_id")
        .select("user_id", day_start("ts", utc_offset))
        .distinct()
    )
    with_cohort = visits.selectExpr(
        "day_start", "min(day_start) OVER (PARTITION BY user_id) AS cohort_start"
    )
    cohorts = with_cohort.groupBy(
        "cohort_start", F.expr(f"(day_start - cohort_start) div {DAY} AS day_offset")
    )
    cohort_size = "first(visitors) OVER (PARTITION BY cohort_start ORDER BY day_offset)"
    return cohorts.agg(F.expr("count(*) AS visitors")).selectExpr(
        "*", f"visitors / {cohort_size} AS share"
    )


def traffic_without_blacklisted(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Count hourly views and visitors, with and without users who exceeded the ad-click cap that day."""
    usage = click_quota(cap, utc_offset).usage(read_clicks(spark, data_dir))
    blacklist = (
        usage.filter("dropped > 0")
        .selectExpr("user_id", "day_start", "true AS is_listed")
        .distinct()
    )
    visits = (
        read_views(spark, data_dir, "user_id").groupBy(hour_end(), "user_id").count()
    )
    with_day = visits.select("*", day_start(f"window_end - {HOUR}", utc_offset))
    return (
        with_day.join(blacklist, ["user_id", "day_start"], "left")
        .groupBy("window_end")
        .agg(
            F.expr("sum(count) AS views"),
            F.expr("count(*) AS visitors"),
            F.expr("sum(IF(is_listed, 0, count)) AS clean_views"),
            F.expr("count_if(is_listed IS NULL) AS clean_visitors"),
        )
    )
