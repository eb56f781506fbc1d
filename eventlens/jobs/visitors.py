"""Persisted visitor aggregates, updated incrementally without rereading earlier events."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import all_not_null
from eventlens.functions.times import DAY, HOUR, SHOP_UTC_OFFSET, day_start, hour_end
from eventlens.operators import bloom
from eventlens.operators.distinct import distinct_sketch
from eventlens.session import cached, materialize, scratch_path
from eventlens.sinks.tables import DailyTable, SnapshotTable, UpsertTable
from eventlens.sources.events import IS_VIEW
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.tables import BEHAVIOR_EVENTS


def merge_hourly_events(
    events: DataFrame, output_dir: str, *, increment: str
) -> DataFrame:
    """Merge typed behaviour events into the ``hours`` table of exact view and visitor counts.

    Each increment is stored as view counts per hour and user, from which the affected hours are
    recomputed. Increments can therefore arrive in any order, and merging one again under the same
    name is idempotent, even after an interrupted run.
    """
    spark = events.sparkSession
    visits = DailyTable(
        spark,
        f"{output_dir}/visits",
        "day_start BIGINT, window_end BIGINT, user_id BIGINT, views BIGINT",
    )
    hourly_counts = UpsertTable(
        spark,
        f"{output_dir}/hours",
        "window_end BIGINT, views BIGINT, visitors BIGINT",
        keys=["window_end"],
    )
    views = events.filter(f"{IS_VIEW} AND ts IS NOT NULL")
    with cached(
        views.groupBy(day_start("ts", 0), hour_end(), "user_id").agg(
            F.expr("count(*) AS views")
        )
    ) as new_visits:
        # Small enough to broadcast: at most 24 rows per day partition listed by the write.
        affected_hours = F.broadcast(new_visits.select("window_end").distinct())
        affected_visits = visits.write(new_visits, increment).join(
            affected_hours, "window_end", "left_semi"
        )
        agg_exprs = F.expr("sum(views) AS views"), F.expr(
            "count(DISTINCT user_id) AS visitors"
        )
        hourly_counts.write(affected_visits.groupBy("window_end").agg(*agg_exprs))
    return hourly_counts.read()


def merge_hourly_lines(
    lines: DataFrame, output_dir: str, *, increment: str
) -> DataFrame:
    """Merge raw behaviour log lines into the ``hours`` table of exact view and visitor counts."""
    return merge_hourly_events(BEHAVIOR.events(lines), output_dir, increment=increment)


def sketch_visitors(
    events: DataFrame, output_dir: str, *, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Merge behaviour events into hourly HLL ``sketches`` and estimate visitors per hour, per day and overall.

    Sketches ignore duplicate users, so reloading the same events is idempotent.
    """
    if utc_offset % HOUR:
        raise ValueError(
            "Days can be made from hourly sketches only if the offset is whole hours"
        )
    sketches = UpsertTable(
        events.sparkSession,
        f"{output_dir}/sketches",
        "window_end BIGINT, sketch BINARY",
        keys=["window_end"],
    )
    with cached(
        _filter_valid_views(events)
        .groupBy(hour_end())
        .agg(distinct_sketch("user_id").alias("sketch"))
    ) as new_sketches:
        combined = new_sketches.unionByName(
            sketches.read(matching=new_sketches.select("window_end"))
        )
        sketches.write(
            combined.groupBy("window_end").agg(
                F.expr("hll_union_agg(sketch) AS sketch")
            )
        )

    hourly_sketches = sketches.read().selectExpr(
        f"window_end - {HOUR} AS hour_start", "sketch"
    )
    period_sketches = hourly_sketches.select(
        "*", day_start("hour_start", utc_offset)
    ).selectExpr(
        "stack(3, 'hour', hour_start, 'day', day_start, 'all', 0L) AS (level, period_start)",
        "sketch",
    )
    visitors = F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS visitors")
    return period_sketches.groupBy("level", "period_start").agg(visitors)


def count_new_visitors(
    events: DataFrame, output_dir: str, *, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Upsert daily total and first-time visitor counts into ``days``, using the ``seen`` Bloom filter of past users.

    Loads may end mid-day, arrive late, overlap or be repeated. Daily visitors are stored in ``visits``, and counts
    are recomputed from the load's earliest day onward, using a filter snapshot from before that day. A load of only
    later days needs no history beyond the filter. False positives occasionally classify a new user as returning,
    but a returning user is never classified as new.
    """
    spark = events.sparkSession
    visits = DailyTable(
        spark, f"{output_dir}/visits", "day_start BIGINT, user_id BIGINT"
    )
    bloom_table = SnapshotTable(
        spark,
        f"{output_dir}/seen",
        f"{bloom.FILTER_SCHEMA}, before_day BIGINT, revised_from BIGINT",
    )
    daily_counts = UpsertTable(
        spark,
        f"{output_dir}/days",
        "day_start BIGINT, visitors BIGINT, new_visitors BIGINT",
        keys=["day_start"],
    )
    with cached(
        _filter_valid_views(events)
        .select(day_start("ts", utc_offset), "user_id")
        .distinct()
    ) as new_visits:
        min_day, peak_day, max_day = new_visits.selectExpr(
            "min(day_start)", "mode(day_start)", "max(day_start)"
        ).first()
        if min_day is None:
            return daily_counts.read()
        visits.write(new_visits, f"load-{uuid.uuid4().hex}")

    base_filter, cutoff_day = _get_bloom_filter_before(bloom_table, min_day)
    recent_visits = visits.read(
        [day for day in visits.days() if cutoff_day is None or day >= cutoff_day]
    )
    recent_visits = materialize(recent_visits.distinct(), "visits")
    flagged_visits, filter_updates = bloom.flag_first_occurrences(
        recent_visits, "user_id", "day_start", base_filter
    )
    agg_exprs = F.expr("count(*) AS visitors"), F.expr(
        "count_if(is_new) AS new_visitors"
    )
    daily_counts.write(flagged_visits.groupBy("day_start").agg(*agg_exprs))
    # Snapshot at both cutoffs: the next load will likely continue this load's busiest day or start after its last day.
    for before_day in (peak_day, max_day + DAY):
        merged_filter = bloom.merge_bloom_filters(
            base_filter, filter_updates.filter(f"day_start < {before_day}")
        )
        bloom_table.write(
            merged_filter.selectExpr(
                "*", f"{before_day}L AS before_day", f"{min_day}L AS revised_from"
            )
        )
    return daily_counts.read()


def _get_bloom_filter_before(
    bloom_table: SnapshotTable, day: int
) -> tuple[DataFrame, int | None]:
    """Return the latest valid Bloom filter with a cutoff on or before ``day``, along with that cutoff.

    A filter contains only users seen before its cutoff, and becomes stale once a later load revises a day it covers.
    """
    for snapshot in bloom_table.versions():
        if metadata := snapshot.select("before_day", "revised_from").first():
            if metadata.before_day <= day:
                return snapshot, metadata.before_day
            day = min(day, metadata.revised_from)
    return bloom_table.read().limit(0), None


def _filter_valid_views(events: DataFrame) -> DataFrame:
    return events.filter(IS_VIEW).filter(all_not_null(["user_id", "ts"]))


def unique_visitors_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors per hour, per day and overall from hourly sketches of the stored events."""
    return sketch_visitors(
        BEHAVIOR_EVENTS.read(spark, data_dir), scratch_path(spark, "visitor-sketches")
    )


def new_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily first-time visitors from the stored events."""
    return count_new_visitors(
        BEHAVIOR_EVENTS.read(spark, data_dir), scratch_path(spark, "new-visitors")
    )
