"""Streaming counts of app marketing events, ingested as typed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR, HOURLY, Windows, millis_to_seconds
from eventlens.plans.marketing import CHANNEL_KEYS, CHANNEL_WINDOWS
from eventlens.sinks.tables import AppendTable
from eventlens.sources.tables import MARKET_EVENTS, Table
from eventlens.streaming.job import Job
from eventlens.streaming.panes import run_window_counts, make_window_writer
from eventlens.streaming.watermarks import run_window_aggregation

COUNTS_SCHEMA = "window_end BIGINT, channel STRING, behavior STRING, cnt BIGINT"
_UNTIMED_EVENTS = Table(MARKET_EVENTS.name, "channel STRING, behavior STRING")


def count_channels(
    job: Job, *, windows: Windows = CHANNEL_WINDOWS, wait: int = 0
) -> DataFrame:
    """Count events per channel and behaviour by recorded arrival time, appending closed windows to ``counts``."""
    events = job.records(MARKET_EVENTS).select(
        *CHANNEL_KEYS, millis_to_seconds("arrived_ms")
    )
    counts = job.table(AppendTable, "counts", COUNTS_SCHEMA)
    run_window_counts(
        job, events, CHANNEL_KEYS, windows, wait, make_window_writer(counts, windows)
    )
    return counts.read()


def count_channels_by_wall_clock(
    job: Job, *, windows: Windows = CHANNEL_WINDOWS
) -> DataFrame:
    """Write ``counts`` over processing-time windows, for sources without timestamps."""
    # Spark checkpoints each micro-batch's timestamp, so a retry assigns the same timestamp to its rows.
    events = job.records(_UNTIMED_EVENTS).selectExpr(
        "*", "unix_seconds(current_timestamp()) AS ts"
    )
    counts = job.table(AppendTable, "counts", COUNTS_SCHEMA)
    run_window_counts(
        job,
        events,
        CHANNEL_KEYS,
        windows,
        0,
        make_window_writer(counts, windows),
        wall_clock=True,
    )
    return counts.read()


def count_distinct_channel_events(job: Job, *, wait: int = 2 * HOUR) -> DataFrame:
    """Write hourly ``counts`` per channel and behaviour, deduplicating redelivered events."""

    def count_deduplicated(df: DataFrame, window: Column) -> DataFrame:
        # Deduplicate by keeping one state row per event until its hourly window closes.
        deduplicated = df.groupBy(window, *CHANNEL_KEYS, "user_id", "ts_ms").count()
        return deduplicated.groupBy("window", *CHANNEL_KEYS).agg(
            F.expr("count(*) AS cnt")
        )

    events = (
        job.records(MARKET_EVENTS)
        .filter("ts_ms IS NOT NULL")
        .select("*", millis_to_seconds("ts_ms"))
    )
    counts = job.table(AppendTable, "counts", COUNTS_SCHEMA)
    run_window_aggregation(job, events, HOURLY, wait, count_deduplicated, counts)
    return counts.read()


def channel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events through the arrival-time channel count job."""
    return count_channels(Job.replay(spark, data_dir, MARKET_EVENTS))


def processing_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events through the processing-time count job, treating them all as arriving now."""
    return count_channels_by_wall_clock(Job.replay(spark, data_dir, MARKET_EVENTS))


def stream_dedup_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events through the deduplicated hourly count job."""
    return count_distinct_channel_events(Job.replay(spark, data_dir, MARKET_EVENTS))
