"""Web request analytics by URL and client IP."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import MINUTE, Windows
from eventlens.operators import windows as sliding
from eventlens.operators.graph import page_rank
from eventlens.operators.ordered import Ordered, next_non_null, previous_non_null
from eventlens.operators.ranking import leaderboards, top_per_window
from eventlens.operators.sequences import count_transitions
from eventlens.sources.events import read_requests
from eventlens.sources.tables import WEB_REQUESTS

URL_WINDOWS = Windows(10 * MINUTE, 5)
TOP_N = 5


def url_leaderboards(ranking: DataFrame) -> DataFrame:
    return leaderboards(ranking, "url", label="URL", rule_width=24)


def url_counts(
    spark: SparkSession, data_dir: str, *, windows: Windows = URL_WINDOWS
) -> DataFrame:
    """Count GET requests per URL and window. URLs are matched exactly, and static assets are included."""
    return sliding.windowed_count(read_requests(spark, data_dir), ["url"], windows)


def hot_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = URL_WINDOWS,
    top: int = TOP_N,
) -> DataFrame:
    """Return the most requested URLs in each window, including late requests that the streaming ranking drops."""
    spans = sliding.build_count_spans(read_requests(spark, data_dir), ["url"], windows)
    return top_per_window(
        sliding.sum_overlapping_spans(spans, ["url"], windows),
        windows,
        "cnt",
        "url",
        top,
    )


def request_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = URL_WINDOWS,
    min_requests: int = 100,
) -> DataFrame:
    """Find IPs that sent at least ``min_requests`` in any window, such as scrapers, with their peak count."""
    spans = sliding.build_count_spans(
        WEB_REQUESTS.read(spark, data_dir, "ip", "ts"), ["ip"], windows
    )
    high_rate_spans = sliding.sum_overlapping_spans(spans, ["ip"], windows).filter(
        f"cnt >= {min_requests}"
    )
    return high_rate_spans.groupBy("ip").agg(
        F.expr("min(first_end) AS first_window_end"),
        F.expr("max(last_end) AS last_window_end"),
        F.expr("max(cnt) AS peak_cnt"),
        F.expr("min_by(first_end, struct(-cnt, first_end)) AS peak_window_end"),
    )


def page_navigation_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    within: int = 30 * MINUTE,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Score pages with PageRank over the transitions between each IP's consecutive page views."""
    views = _read_page_views(spark, data_dir)
    edges = count_transitions(views, ["ip"], "url", within).withColumnRenamed(
        "cnt", "weight"
    )
    scores = page_rank(
        views.selectExpr("url AS node").distinct(), edges, damping, tolerance
    )
    return scores.withColumnRenamed("node", "url")


def page_engagement(
    spark: SparkSession, data_dir: str, *, gap: int = 30 * MINUTE
) -> DataFrame:
    """Compute views, visits (sessions), entries, exits, bounces and mean dwell time per page.

    An IP's session ends after more than ``gap`` seconds of inactivity. Its last view has no dwell time.
    """
    sessionized = (
        Ordered.by(
            _read_page_views(spark, data_dir).select("ip", "url", "ts", "seq"), ["ip"]
        )
        .scan(last_ts=previous_non_null("ts"), next=next_non_null("struct(url, ts)"))
        .derive(
            is_entry=f"(ts - last_ts <= {gap}) IS NOT TRUE",
            stay=f"IF(next.ts - ts <= {gap}, next.ts - ts, NULL)",
        )
        .scan(entry_seq=previous_non_null("IF(is_entry, seq, NULL)"))
    )
    session_page_stats = sessionized.rows.groupBy(
        "ip", F.expr("IF(is_entry, seq, entry_seq) AS visit"), "url"
    ).agg(
        F.expr("count(*) AS views"),
        F.expr("bool_or(is_entry) AS is_entry"),
        F.expr("bool_or(stay IS NOT NULL AND next.url != url) AS leads_on"),
        F.expr("count(stay) AS stays"),
        F.expr("sum(stay) AS seconds"),
    )
    return session_page_stats.groupBy("url").agg(
        F.expr("sum(views) AS views"),
        F.expr("count(*) AS visits"),
        F.expr("count_if(is_entry) AS entries"),
        F.expr("sum(views - stays) AS exits"),
        F.expr("count_if(is_entry AND NOT leads_on) AS bounces"),
        F.expr("try_divide(sum(seconds), sum(stays)) AS mean_stay_seconds"),
    )


def _read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir, "ip").filter(
        "NOT startswith(url, '/static/')"
    )
