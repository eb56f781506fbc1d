"""Streaming jobs for page views, unique visitors and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import all_not_null
from eventlens.functions.hashing import bitmap_position, salt
from eventlens.functions.times import DAY, HOUR, HOURLY, MINUTE, Windows, hour_end
from eventlens.operators.distinct import count_set_bits_by_bucket, distinct_sketch
from eventlens.plans.traffic import NUM_SALT_BUCKETS
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable, UpsertTable
from eventlens.sources.events import IS_BUY, IS_VIEW
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.tables import BEHAVIOR_EVENTS
from eventlens.streaming.job import Job
from eventlens.streaming.watermarks import (
    count_in_windows,
    run_session_aggregation,
    run_window_aggregation,
    time_window,
    with_watermark,
    with_window_end,
)

SLIDING_HOUR_WINDOWS = Windows(HOUR, 5 * MINUTE)
VISITORS_SCHEMA = "window_end BIGINT, views BIGINT, visitors BIGINT"
SESSION_SCHEMA = "user_id BIGINT, first_ts BIGINT, last_ts BIGINT, event_count BIGINT, views BIGINT, buys BIGINT"


def count_events(
    job: Job,
    *,
    keys: tuple[str, ...] = ("behavior",),
    windows: Windows = HOURLY,
    wait: int = BEHAVIOR.disorder,
) -> DataFrame:
    """Count typed behaviour events by window and ``keys``, appending closed windows to ``counts``."""

    def count_by_keys(events: DataFrame, window: Column) -> DataFrame:
        return events.groupBy(window, *keys).agg(F.expr("count(*) AS cnt"))

    columns = [
        "window_end BIGINT",
        *(f"{key} {BEHAVIOR_EVENTS.columns[key]}" for key in keys),
        "cnt BIGINT",
    ]
    counts = job.table(AppendTable, "counts", ", ".join(columns))
    run_window_aggregation(
        job,
        job.records(BEHAVIOR_EVENTS).filter("ts IS NOT NULL"),
        windows,
        wait,
        count_by_keys,
        counts,
    )
    return counts.read()


def count_page_views(
    job: Job, *, windows: Windows = HOURLY, wait: int = BEHAVIOR.disorder
) -> DataFrame:
    """Write each window's page view count to ``page_views`` when the window closes."""
    return _write_closed_windows(
        job, "page_views", count_in_windows(_read_view_stream(job, wait), [], windows)
    )


def count_page_views_salted(
    job: Job,
    *,
    windows: Windows = HOURLY,
    parts: int = NUM_SALT_BUCKETS,
    wait: int = BEHAVIOR.disorder,
) -> DataFrame:
    """Count views per window with a salted two-stage aggregation and write the totals to ``page_views``."""
    partial_counts = count_in_windows(
        _read_view_stream(job, wait), [salt("seq", parts)], windows
    )
    return _write_closed_windows(
        job,
        "page_views",
        partial_counts.groupBy("window").agg(F.expr("sum(cnt) AS cnt")),
    )


def count_visitors(
    job: Job, *, windows: Windows = HOURLY, wait: int = BEHAVIOR.disorder
) -> DataFrame:
    """Write each window's exact distinct visitor count to ``visitors`` when the window closes."""
    user_counts = count_in_windows(_read_view_stream(job, wait), ["user_id"], windows)
    return _write_closed_windows(
        job, "visitors", user_counts.groupBy("window").agg(F.expr("count(*) AS cnt"))
    )


def count_visitors_in_bitmaps(
    job: Job, *, hashing: str = "digits", wait: int | None = None
) -> DataFrame:
    """Upsert hourly visitor counts into ``visitors``, computed as the number of set bits in a fixed-size bitmap.

    If ``wait`` is set, a bitmap is evicted that long after its hour ends. Otherwise, late events are never dropped.
    """
    position = bitmap_position("user_id", hashing)
    if wait is None:
        updates = count_set_bits_by_bucket(
            job.events(BEHAVIOR).filter(IS_VIEW), [hour_end()], position
        )
    else:
        updates = with_window_end(
            count_set_bits_by_bucket(
                _read_view_stream(job, wait), [time_window(HOURLY)], position
            )
        )
    buckets = job.state(
        UpsertTable, "buckets", updates.schema, keys=["window_end", "bucket"]
    )
    visitors = job.table(
        UpsertTable, "visitors", "window_end BIGINT, cnt BIGINT", keys=["window_end"]
    )

    def write_batch(updated_buckets: DataFrame, batch_id: int) -> None:
        with cached(updated_buckets):
            buckets.write(updated_buckets, batch_id)
            buckets_by_hour = buckets.read(
                matching=updated_buckets.select("window_end")
            ).groupBy("window_end")
            visitors.write(buckets_by_hour.agg(F.expr("sum(marked) AS cnt")), batch_id)

    job.run(updates, write_batch, output_mode="update")
    return visitors.read()


def estimate_visitors(
    job: Job, *, windows: Windows = SLIDING_HOUR_WINDOWS, wait: int = DAY
) -> DataFrame:
    """Read typed events and upsert each window's view count and approximate visitor count into ``visitors``.

    Each window's state is one fixed-size HLL sketch, which accepts late events until ``wait`` after the window ends.
    """

    def aggregate_views(views: DataFrame, window: Column) -> DataFrame:
        distinct_users = F.hll_sketch_estimate(distinct_sketch("user_id"))
        return views.groupBy(window).agg(
            F.expr("count(*) AS views"), distinct_users.alias("visitors")
        )

    views = (
        job.records(BEHAVIOR_EVENTS)
        .filter(IS_VIEW)
        .filter(all_not_null(["user_id", "ts"]))
    )
    visitors = job.table(UpsertTable, "visitors", VISITORS_SCHEMA, keys=["window_end"])
    run_window_aggregation(
        job, views.select("user_id", "ts"), windows, wait, aggregate_views, visitors
    )
    return visitors.read()


def cut_sessions(
    job: Job, *, gap: int = 30 * MINUTE, wait: int = BEHAVIOR.disorder
) -> DataFrame:
    """Sessionize typed events, writing each session to ``sessions`` after more than ``gap`` seconds of inactivity."""
    events = (
        job.records(BEHAVIOR_EVENTS)
        .filter(all_not_null(["user_id", "ts"]))
        .select("user_id", "behavior", "ts")
    )
    agg_exprs = [
        "count(*) AS event_count",
        f"count_if({IS_VIEW}) AS views",
        f"count_if({IS_BUY}) AS buys",
    ]
    sessions = job.table(AppendTable, "sessions", SESSION_SCHEMA)
    run_session_aggregation(job, events, ["user_id"], gap, wait, agg_exprs, sessions)
    return sessions.read()


def _read_view_stream(job: Job, wait: int) -> DataFrame:
    return with_watermark(job, job.events(BEHAVIOR).filter(IS_VIEW), wait)


def _write_closed_windows(job: Job, table_name: str, counts: DataFrame) -> DataFrame:
    closed_windows = with_window_end(counts)
    table = job.table(AppendTable, table_name, closed_windows.schema)
    job.run(closed_windows, table.write)
    return table.read()


def stream_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events and count them per behaviour in hourly tumbling windows."""
    return count_events(Job.replay(spark, data_dir, BEHAVIOR_EVENTS))


def stream_sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events and count them per behaviour in one-hour windows sliding every five minutes."""
    return count_events(
        Job.replay(spark, data_dir, BEHAVIOR_EVENTS), windows=SLIDING_HOUR_WINDOWS
    )


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the hourly page view job."""
    return count_page_views(Job.replay(spark, data_dir))


def page_views_salted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the salted hourly page view job."""
    return count_page_views_salted(Job.replay(spark, data_dir))


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the exact hourly visitor count job."""
    return count_visitors(Job.replay(spark, data_dir))


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the bitmap visitor count job."""
    return count_visitors_in_bitmaps(Job.replay(spark, data_dir))


def stream_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events through the approximate visitor count job."""
    return estimate_visitors(Job.replay(spark, data_dir, BEHAVIOR_EVENTS))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events through the sessionization job."""
    return cut_sessions(Job.replay(spark, data_dir, BEHAVIOR_EVENTS))
