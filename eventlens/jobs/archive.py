"""Long-term archive of all six logs: one table per feed, partitioned by day, with duplicate events flagged."""

import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.times import SHOP_UTC_OFFSET, day_start
from eventlens.session import cached, rows_per_task
from eventlens.sinks.tables import COMPACT_EVERY, AppendTable, DailyTable
from eventlens.sources.feeds import FEEDS, REJECTED_SCHEMA, Feed, get_feed, verdicts

# Spread a load over more cores only while each gets at least this many rows, to avoid many small files.
_MIN_FILE_ROWS = 50_000
# Expected number of rows in the skew-detection sample for an event with enough duplicates to fill a task.
_SAMPLES_PER_TASK = 100


def archive_events(
    events: DataFrame,
    output: str,
    *,
    feed: str,
    utc_offset: int = SHOP_UTC_OFFSET,
    max_loads: int = COMPACT_EVERY,
) -> DataFrame:
    """Append one feed's stored event table to the archive, creating it if needed. Return row counts per feed and day."""
    _append_to_archive(events, output, get_feed(feed), "table", utc_offset, max_loads)
    return _summarize_archive(events.sparkSession, output)


def archive_lines(
    lines: DataFrame,
    output: str,
    *,
    utc_offset: int = SHOP_UTC_OFFSET,
    max_loads: int = COMPACT_EVERY,
) -> DataFrame:
    """Archive raw lines from all feeds and write invalid ones to ``quarantine``. Return row counts per feed and day.

    Each event goes to its event-date partition, however late it arrives; other partitions are untouched. Lines
    whose ``seq`` is already archived are skipped, so loads are idempotent, even after a partial failure. A daily
    partition is compacted once it has received more than ``max_loads`` loads.
    """
    spark = lines.sparkSession

    def archive_feed(feed: Feed) -> None:
        with cached(feed.events(lines)) as events:
            _append_to_archive(events, output, feed, "lines", utc_offset, max_loads)

    with ThreadPoolExecutor(len(FEEDS)) as pool:
        list(pool.map(archive_feed, FEEDS.values()))
    quarantine = AppendTable(spark, f"{output}/quarantine", REJECTED_SCHEMA)
    quarantine.write_missing(verdicts(lines).filter("verdict != 'ok'"), "seq")
    return _summarize_archive(spark, output)


def _table(spark: SparkSession, output: str, feed: Feed) -> DailyTable:
    """Return a feed's archive table, keyed by ``source`` and ``seq``.

    Among rows with identical event fields, all but one are flagged as duplicates in ``is_repeat``.
    """
    schema = f"{feed.table.schema}, source STRING, is_repeat BOOLEAN, day_start BIGINT"
    return DailyTable(spark, f"{output}/{feed.name}", schema)


def _append_to_archive(
    events: DataFrame,
    output: str,
    feed: Feed,
    source: str,
    utc_offset: int,
    max_loads: int,
) -> None:
    table = _table(events.sparkSession, output, feed)
    dedup_keys = [
        "day_start",
        "ts",
        *(name for name in feed.table.columns if name not in ("seq", "ts")),
    ]
    incoming_df = events.select(*feed.table.columns, day_start("ts", utc_offset))
    incoming_per_day = _count_rows_per_day(incoming_df)
    same_source_df = table.read(list(incoming_per_day)).filter(
        F.col("source") == source
    )
    with (
        nullcontext(incoming_df)
        if same_source_df.isEmpty()
        else cached(incoming_df.join(same_source_df, "seq", "left_anti"))
    ) as new_df:
        new_per_day = (
            incoming_per_day if new_df is incoming_df else _count_rows_per_day(new_df)
        )
        archived_df = table.read(list(new_per_day)).select(*dedup_keys)
        combined_df = new_df.withColumn("source", F.lit(source)).unionByName(
            archived_df, allowMissingColumns=True
        )
        flagged_df = _with_original_seq(
            combined_df, dedup_keys, sum(new_per_day.values()) + archived_df.count()
        ).filter("source IS NOT NULL")
        flagged_df = flagged_df.withColumn(
            "is_repeat", F.expr("NOT seq <=> original_seq")
        )
        table.write(flagged_df, f"load-{uuid.uuid4().hex}", is_sorted=True)
    table.merge_files(list(incoming_per_day), max_loads)


def _count_rows_per_day(events: DataFrame) -> dict[int | None, int]:
    return dict(events.groupBy("day_start").count().collect())


def _with_original_seq(
    df: DataFrame, dedup_keys: Sequence[str], row_count: int
) -> DataFrame:
    """Add ``original_seq``: the minimum ``seq`` per key, or null if any ``seq`` is null, as it is for archived rows.

    A single range repartition by time both co-locates duplicates and arranges the rows for writing.
    Skewed keys, which have too many rows for one task, bypass that shuffle and use a broadcast join instead.
    """
    spark = df.sparkSession
    task_size = rows_per_task(spark)
    num_partitions = max(
        1,
        math.ceil(row_count / task_size),
        min(spark.sparkContext.defaultParallelism, row_count // _MIN_FILE_ROWS),
    )
    skewed_hashes = (
        _find_skewed_hashes(df, dedup_keys, task_size) if row_count > task_size else []
    )
    is_skewed = F.xxhash64(*dedup_keys).isin(skewed_hashes)

    seq_window = (
        Window.partitionBy(*dedup_keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    unskewed_df = df.filter(~is_skewed).repartitionByRange(num_partitions, *dedup_keys)
    unskewed_df = unskewed_df.withColumn(
        "original_seq", F.first("seq").over(seq_window)
    )
    if not skewed_hashes:
        return unskewed_df
    skewed_df = df.filter(is_skewed).withColumn("event", F.struct(*dedup_keys))
    original_seqs = skewed_df.groupBy("event").agg(
        F.expr("IF(count(seq) = count(*), min(seq), NULL) AS original_seq")
    )
    return unskewed_df.unionByName(
        skewed_df.join(F.broadcast(original_seqs), "event").drop("event")
    )


def _find_skewed_hashes(
    df: DataFrame, dedup_keys: Sequence[str], task_size: int
) -> list[int]:
    """Return the hashes of keys estimated by sampling to have at least ``task_size / 2`` rows.

    The estimate affects only the execution strategy, not which rows are flagged as duplicates.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / task_size)
    sample_counts = (
        df.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*dedup_keys).alias("digest"))
        .count()
    )
    return [
        row.digest
        for row in sample_counts.filter(
            f"count >= {fraction * task_size / 2}"
        ).collect()
    ]


def _summarize_archive(spark: SparkSession, output: str) -> DataFrame:
    feed_dfs = (
        _table(spark, output, feed)
        .read()
        .selectExpr(f"'{name}' AS feed", "day_start", "source", "is_repeat")
        for name, feed in FEEDS.items()
    )
    return (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("feed", "day_start")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(source = 'lines') AS added"),
            F.expr("count_if(is_repeat) AS repeats"),
        )
    )
