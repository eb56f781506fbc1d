"""Streaming URL counts and rankings, updated when late requests arrive."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.times import DAY, MINUTE, Windows
from eventlens.operators.ranking import top_per_window
from eventlens.operators.windows import explode_windows
from eventlens.plans.urls import TOP_N, URL_WINDOWS, url_leaderboards
from eventlens.session import cached
from eventlens.sinks.tables import UpsertTable
from eventlens.sources.events import IS_REQUEST
from eventlens.sources.feeds import ACCESS
from eventlens.sources.tables import WEB_REQUESTS
from eventlens.streaming.job import Job
from eventlens.streaming.panes import run_counts_with_allowed_lateness

ALLOWED_LATENESS = MINUTE


def rank_urls(
    job: Job,
    *,
    windows: Windows = URL_WINDOWS,
    top: int = TOP_N,
    wait: int = ACCESS.disorder,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Upsert each window's URL ``counts``, ``rankings`` and text ``leaderboards``, updating them on late data."""
    requests = job.events(ACCESS).filter(IS_REQUEST).select("seq", "ts", "url")
    counts = _create_window_upsert_table(job, "counts", "url STRING, cnt BIGINT", "url")
    rankings = _create_window_upsert_table(
        job, "rankings", "rank BIGINT, url STRING, cnt BIGINT", "rank"
    )
    leaderboards = _create_window_upsert_table(job, "leaderboards", "report STRING")

    def write_batch(window_ranges: DataFrame, batch_id: int) -> None:
        with cached(window_ranges), cached(
            top_per_window(window_ranges, windows, "cnt", "url", top)
        ) as top_urls:
            counts.write(
                explode_windows(window_ranges.filter("is_news"), windows), batch_id
            )
            rankings.write(top_urls, batch_id)
            leaderboards.write(url_leaderboards(top_urls), batch_id)

    run_counts_with_allowed_lateness(
        job, requests, ["url"], windows, wait, lateness, write_batch
    )
    return rankings.read()


def track_revisions(
    job: Job,
    *,
    windows: Windows = URL_WINDOWS,
    wait: int = ACCESS.disorder,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Read typed requests and upsert each revised count's initial and current values into ``revised_counts``."""
    requests = job.records(WEB_REQUESTS).filter(IS_REQUEST).select("seq", "ts", "url")
    schema = "url STRING, first_cnt BIGINT, revisions BIGINT, cnt BIGINT"
    revised_counts = _create_window_upsert_table(job, "revised_counts", schema, "url")

    def write_batch(window_ranges: DataFrame, batch_id: int) -> None:
        revised = window_ranges.filter("is_news AND revisions > 0").withColumnRenamed(
            "on_time", "first_cnt"
        )
        revised_counts.write(explode_windows(revised, windows), batch_id)

    run_counts_with_allowed_lateness(
        job, requests, ["url"], windows, wait, lateness, write_batch
    )
    return revised_counts.read()


def _create_window_upsert_table(
    job: Job, name: str, columns: str, *keys: str
) -> UpsertTable:
    """Create a table keyed by window and partitioned by day, tiered so closed windows are rarely rewritten."""
    table_options = {
        "keys": ["window_end", *keys],
        "partitions": {"day": f"window_end div {DAY}"},
        "tiered": True,
    }
    return job.table(
        UpsertTable, name, f"window_end BIGINT, {columns}", **table_options
    )


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the URL ranking job."""
    return rank_urls(Job.replay(spark, data_dir))


def late_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored requests and return the URL counts revised by late data."""
    return track_revisions(Job.replay(spark, data_dir, WEB_REQUESTS))
