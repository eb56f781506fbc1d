"""Streaming top-N rankings of the most viewed items."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import Windows
from eventlens.operators.ranking import (
    compute_changelog,
    materialize_changelog,
    top_n,
    top_per_window,
)
from eventlens.plans.items import (
    ITEM_RANKING_QUERY,
    ITEM_WINDOWS,
    TOP_N,
    item_leaderboards,
)
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable, SnapshotTable, UpsertTable
from eventlens.sources.events import IS_VIEW
from eventlens.sources.feeds import BEHAVIOR
from eventlens.streaming.job import Job
from eventlens.streaming.panes import run_window_counts
from eventlens.streaming.watermarks import repartition_by_key_and_hour, with_watermark

RANKING_SCHEMA = "window_end BIGINT, rank BIGINT, item_id BIGINT, cnt BIGINT"

# Group streaming counts by Spark's built-in windows, so that the watermark can evict their state.
_LIVE_COUNTS_QUERY = """
    SELECT unix_seconds(window.end) AS window_end, item_id, count(*) AS cnt
    FROM item_events
    WHERE behavior = 'pv'
    GROUP BY window(event_time, '{windows.size} seconds', '{windows.step} seconds'), item_id
"""


def rank_items(
    job: Job,
    *,
    windows: Windows = ITEM_WINDOWS,
    top: int = TOP_N,
    wait: int = BEHAVIOR.disorder,
) -> DataFrame:
    """Write each window's most viewed items to ``rankings``, and as text to ``leaderboards``, when it closes."""
    rankings = job.table(AppendTable, "rankings", RANKING_SCHEMA)
    leaderboards = job.table(
        AppendTable, "leaderboards", "window_end BIGINT, report STRING"
    )

    def write_rankings(count_ranges: DataFrame, batch_id: int) -> None:
        with cached(
            top_per_window(count_ranges, windows, "cnt", "item_id", top)
        ) as ranking:
            rankings.write(ranking, batch_id)
            leaderboards.write(item_leaderboards(ranking), batch_id)

    page_views = job.events(BEHAVIOR).filter(IS_VIEW).select("seq", "item_id", "ts")
    run_window_counts(job, page_views, ["item_id"], windows, wait, write_rankings)
    return rankings.read()


def rank_items_in_sql(
    job: Job,
    *,
    windows: Windows = ITEM_WINDOWS,
    top: int = TOP_N,
    wait: int = BEHAVIOR.disorder,
) -> DataFrame:
    """Rank items in SQL while their windows are still open, and write inserts and retractions to ``changelog``.

    Registers the streaming temp views ``item_events`` and ``item_counts``, plus ``item_ranking``, which shows
    every window's ranking as of the latest batch. Returns the net result of applying the changelog.
    """
    spark = job.spark
    page_views = with_watermark(job, job.events(BEHAVIOR).filter(IS_VIEW), wait)
    repartition_by_key_and_hour(page_views, ["item_id"]).createOrReplaceTempView(
        "item_events"
    )
    counts = spark.sql(_LIVE_COUNTS_QUERY.format(windows=windows))
    counts.createOrReplaceTempView("item_counts")
    changelog = job.table(AppendTable, "changelog", f"{RANKING_SCHEMA}, is_add BOOLEAN")
    open_rankings = job.state(SnapshotTable, "open_rankings", RANKING_SCHEMA)
    rankings = job.state(
        UpsertTable,
        "rankings",
        RANKING_SCHEMA,
        keys=["window_end", "rank"],
        tiered=True,
    )
    rankings.read().createOrReplaceTempView("item_ranking")

    def update_rankings(updated_counts: DataFrame, batch_id: int) -> None:
        previous_ranking = open_rankings.read(before=batch_id)
        # Counts only increase, so a window's new top N comes from its previous top N and the top N updated counts.
        top_updated = top_n(updated_counts, ["window_end"], "cnt", "item_id", top)
        candidates = top_updated.unionByName(previous_ranking).groupBy(
            "window_end", "item_id"
        )
        candidates.agg(F.expr("max(cnt) AS cnt")).createOrReplaceTempView("item_counts")
        with cached(
            updated_counts.sparkSession.sql(ITEM_RANKING_QUERY.format(top=top))
        ) as new_ranking:
            changelog.write(compute_changelog(previous_ranking, new_ranking), batch_id)
            rankings.write(new_ranking, batch_id)
            # Spark closes a window one batch after the watermark passes it, so base eviction on the previous batch.
            max_window_end = previous_ranking.selectExpr(
                "coalesce(max(window_end), 0)"
            ).first()[0]
            open_rankings.write(
                new_ranking.filter(
                    f"window_end >= {max_window_end - windows.size - wait}"
                ),
                batch_id,
            )
        rankings.read().createOrReplaceTempView("item_ranking")

    job.run(
        counts,
        update_rankings,
        output_mode="update",
        rows_per_event=math.ceil(windows.size / windows.step),
    )
    return materialize_changelog(changelog.read())


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log lines through the streaming item ranking."""
    return rank_items(Job.replay(spark, data_dir))


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log lines through the SQL ranking and return the net result of its changelog."""
    return rank_items_in_sql(Job.replay(spark, data_dir))
