"""Streaming ad-click counts and the click-fraud blacklist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import all_not_null
from eventlens.functions.hashing import STATE_BUCKETS, hash_bucket_sql
from eventlens.functions.times import DAY, SHOP_UTC_OFFSET, Windows
from eventlens.operators.quota import DailyQuota
from eventlens.operators.windows import explode_windows
from eventlens.plans.ads import AD_WINDOWS, CLICK_CAP, blacklist_message, click_quota
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable, UpsertTable
from eventlens.sources.feeds import AD_CLICK
from eventlens.sources.tables import AD_CLICK_EVENTS
from eventlens.streaming.clock import MicroBatch, run_with_watermark
from eventlens.streaming.job import Job
from eventlens.streaming.panes import (
    close_windows,
    run_window_counts,
    make_window_writer,
)

COUNTS_SCHEMA = "window_end BIGINT, province STRING, cnt BIGINT"
_DAY_KEYS_SCHEMA = "user_id BIGINT, ad_id BIGINT, day_start BIGINT"
BLACKLIST_SCHEMA = (
    "user_id BIGINT, offences BIGINT, ad_count BIGINT, day_count BIGINT,"
    " first_ts BIGINT, last_ts BIGINT, dropped BIGINT"
)


def count_clicks(
    job: Job, *, windows: Windows = AD_WINDOWS, wait: int = AD_CLICK.disorder
) -> DataFrame:
    """Write click counts per province to ``counts`` as each window closes."""
    counts = job.table(AppendTable, "counts", COUNTS_SCHEMA)
    run_window_counts(
        job,
        job.events(AD_CLICK),
        ["province"],
        windows,
        wait,
        make_window_writer(counts, windows),
    )
    return counts.read()


def count_clicks_within_cap(
    job: Job,
    *,
    windows: Windows = AD_WINDOWS,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
    wait: int = AD_CLICK.disorder,
) -> DataFrame:
    """Blacklist a user for the day at their ``cap``-th click on one ad, and count only the clicks before that.

    The click that reaches the cap is written to ``warnings``. Accepted clicks are counted per province and written
    to ``counts`` as each window closes. Clicks are numbered in event-time order after the watermark delay ``wait``.
    A late click is numbered after those already processed, and counts only in its windows that are still open.
    """
    quota = click_quota(cap, utc_offset)
    counts = job.table(AppendTable, "counts", COUNTS_SCHEMA)
    warnings = job.table(
        AppendTable,
        "warnings",
        "user_id BIGINT, ad_id BIGINT, ts BIGINT, message STRING",
    )
    quota_usage = job.state(
        UpsertTable,
        "used",
        f"{_DAY_KEYS_SCHEMA}, event_count BIGINT",
        keys=quota.day_keys,
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        on_time_clicks = batch.on_time(
            batch_df, useful_until=F.greatest("ts", windows.last_end() - 1)
        )
        clicks = batch.resume("waiting_clicks", on_time_clicks)
        batch.carry("waiting_clicks", clicks.filter(f"ts >= {batch.now}"))
        ready_clicks = clicks.filter(f"ts < {batch.now}")
        previous_usage = quota_usage.read(
            before=batch.batch_id,
            matching=quota.with_day(ready_clicks).select(*quota.day_keys),
        )
        with cached(quota.number(ready_clicks, previous_usage)) as numbered_df:
            first_dropped = numbered_df.filter(f"event_no = {quota.allowed + 1}")
            warnings.write(
                first_dropped.select("*", blacklist_message(cap)), batch.batch_id
            )
            closed_windows = close_windows(
                numbered_df.filter("passes"), ["province"], windows, batch
            )
            counts.write(explode_windows(closed_windows, windows), batch.batch_id)

            is_unexpired = f"day_start + {DAY + windows.size} > {batch.now}"
            totals = (
                numbered_df.filter(is_unexpired)
                .groupBy(*quota.day_keys)
                .agg(F.expr("max(event_no) AS event_count"))
            )
            quota_usage.write(totals, batch.batch_id, keep=is_unexpired)

    run_with_watermark(job, job.events(AD_CLICK).drop("city"), wait, process_batch)
    return counts.read()


def keep_blacklist(
    job: Job,
    *,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Maintain the ``blacklist`` table of users who have reached the daily click cap.

    Reads typed click events and accepts arbitrarily late data. State has one row per user, ad and day, partitioned
    by day and into ``buckets`` hash buckets by user. Each batch reads only the partitions that its clicks affect.
    """
    quota = click_quota(cap, utc_offset)
    clicks = job.records(AD_CLICK_EVENTS).filter(
        all_not_null(["user_id", "ad_id", "ts"])
    )

    def create_daily_state(
        name: str, value_schema: str, **partitions: str
    ) -> UpsertTable:
        table_options = {
            "keys": quota.day_keys,
            "partitions": {**partitions, "bucket": hash_bucket_sql("user_id", buckets)},
        }
        return job.state(
            UpsertTable,
            name,
            f"{_DAY_KEYS_SCHEMA}, {value_schema}",
            tiered=True,
            **table_options,
        )

    daily_clicks = create_daily_state(
        "daily_clicks", "clicks BIGINT, earliest ARRAY<BIGINT>", day="day_start"
    )
    offences = create_daily_state("offences", "ts BIGINT, dropped BIGINT")
    blacklist = job.table(
        UpsertTable, "blacklist", BLACKLIST_SCHEMA, keys=["user_id"], tiered=True
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        clicks_per_second = (
            quota.with_day(batch_df)
            .groupBy(*quota.day_keys, "ts")
            .agg(F.expr("count(*) AS clicks"))
        )
        with cached(clicks_per_second):
            previous_counts = daily_clicks.read(
                before=batch_id, matching=clicks_per_second.select(*quota.day_keys)
            )
            with cached(
                _merge_click_counts(previous_counts, clicks_per_second, quota)
            ) as updated_counts:
                daily_clicks.write(updated_counts, batch_id)
                over_quota = updated_counts.filter(f"clicks > {quota.allowed}")
                offence_exprs = (
                    f"earliest[{quota.allowed}] AS ts",
                    f"clicks - {quota.allowed} AS dropped",
                )
                offences.write(
                    over_quota.selectExpr(*quota.day_keys, *offence_exprs), batch_id
                )
                blacklist.write(
                    _aggregate_offences_by_user(
                        offences.read(matching=over_quota.select("user_id"))
                    ),
                    batch_id,
                )

    job.run(clicks.select("user_id", "ad_id", "ts"), upsert_batch)
    return blacklist.read()


def _merge_click_counts(
    previous_counts: DataFrame, clicks_per_second: DataFrame, quota: DailyQuota
) -> DataFrame:
    """Merge new clicks into the ``clicks`` total and ``earliest`` timestamps for each key and day.

    ``earliest`` holds the timestamps up to and including the first over-quota click. Both aggregates merge exactly.
    """
    max_timestamps = quota.allowed + 1
    new_counts = clicks_per_second.selectExpr(
        *quota.day_keys,
        "clicks",
        f"array_repeat(ts, int(least(clicks, {max_timestamps}))) AS earliest",
    )
    earliest_expr = f"slice(sort_array(flatten(collect_list(earliest))), 1, {max_timestamps}) AS earliest"
    return (
        new_counts.unionByName(previous_counts)
        .groupBy(*quota.day_keys)
        .agg(F.expr("sum(clicks) AS clicks"), F.expr(earliest_expr))
    )


def _aggregate_offences_by_user(offences: DataFrame) -> DataFrame:
    return offences.groupBy("user_id").agg(
        F.expr("count(*) AS offences"),
        F.expr("count(DISTINCT ad_id) AS ad_count"),
        F.expr("count(DISTINCT day_start) AS day_count"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("sum(dropped) AS dropped"),
    )


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log lines through the streaming click count per province."""
    return count_clicks(Job.replay(spark, data_dir))


def ad_click_blacklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log lines through the streaming click count per province, applying the daily cap."""
    return count_clicks_within_cap(Job.replay(spark, data_dir))


def stream_blacklist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored click events through the streaming blacklist job."""
    return keep_blacklist(Job.replay(spark, data_dir, AD_CLICK_EVENTS))
