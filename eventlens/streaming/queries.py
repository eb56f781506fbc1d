"""Configure and start a job's streaming queries, and await their termination."""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.session import default_settings, is_local, rows_per_task

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Small shuffle outputs often grow 100x when exploded into windows, so limit coalescing to preserve parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Merge a hot key's events into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A backfill holds a sketch for each of thousands of windows; the default falls back to sorting beyond 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
# Each state partition holds an off-heap write buffer (64 MB by default), even between tasks.
_MANY_PARTITIONS_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8"
}


def run_together(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    stop_event: threading.Event,
    closes_windows: bool,
    batch_rows: int | None = None,
) -> None:
    """Run queries until all terminate, one fails or ``stop_event`` is set. All queries are stopped on exit.

    With ``closes_windows``, advancing the watermark triggers one more micro-batch even without input. With
    ``batch_rows``, new checkpoints get enough shuffle partitions to aggregate that many rows in one batch.
    """
    settings = _DEFAULTS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(closes_windows)
    }
    if is_local(spark):
        # Stateful queries cannot coalesce small partitions, and Spark's default of 200 is too many for one machine.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    if batch_rows is not None:
        settings |= _MANY_PARTITIONS_SETTINGS

    active_queries: list[StreamingQuery] = []
    try:
        # A query copies the session's settings when it starts.
        with default_settings(spark, settings), _ensure_shuffle_partitions(
            spark, batch_rows or 0
        ):
            for writer in writers:
                active_queries.append(writer.start())
        while active_queries and not stop_event.is_set():
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _ensure_shuffle_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase the number of shuffle partitions if it is too low for the given row count."""
    original_setting = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            math.ceil(rows / rows_per_task(spark)),
        ),
    )
    try:
        yield
    finally:
        if original_setting is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_setting)
