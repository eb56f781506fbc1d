"""Streaming counts over heavily overlapping sliding windows.

State holds one span (see ``operators.windows``) per key and slide interval, not one count per key and window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import Windows
from eventlens.operators.lateness import build_lateness_spans, with_max_seen_ts
from eventlens.operators.windows import (
    sum_overlapping_spans,
    clip_spans,
    build_count_spans,
    explode_windows,
)
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable
from eventlens.streaming.clock import MicroBatch, run_with_watermark
from eventlens.streaming.job import BatchHandler, Job


def close_windows(
    events: DataFrame, keys: Sequence[str], windows: Windows, batch: MicroBatch
) -> DataFrame:
    """Add new events to the open window counts, and return ``cnt`` for each range of newly closed windows."""
    first_due = windows.last_closed(batch.before) + windows.step
    last_due = windows.last_closed(batch.now)
    recent_spans = batch.resume(
        "recent_spans", build_count_spans(events, keys, windows)
    )
    if first_due > last_due:
        # No window closed, so rewrite only the few spans accumulated since the last one did.
        batch.carry("recent_spans", _merged(recent_spans, keys, ["cnt"]))
        return recent_spans.limit(0)

    spans = batch.resume("open_spans", recent_spans)
    batch.carry(
        "open_spans", _merged(spans.filter(f"last_end > {batch.now}"), keys, ["cnt"])
    )
    batch.carry("recent_spans", recent_spans.limit(0))
    return sum_overlapping_spans(clip_spans(spans, first_due, last_due), keys, windows)


def run_window_counts(
    job: Job,
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    delay: int,
    publish: BatchHandler,
    *,
    wall_clock: bool = False,
) -> None:
    """Publish counts per window range as windows close. A late event counts only in its windows that are still open."""

    def process_batch(new_events: DataFrame, batch: MicroBatch) -> None:
        on_time = batch.on_time(new_events, useful_until=windows.last_end() - 1)
        publish(close_windows(on_time, keys, windows, batch), batch.batch_id)

    run_with_watermark(job, events, delay, process_batch, wall_clock=wall_clock)


def make_window_writer(table: AppendTable, windows: Windows) -> BatchHandler:
    """Return a ``publish`` callback that writes one row per window and key."""
    return lambda window_ranges, batch_id: table.write(
        explode_windows(window_ranges, windows), batch_id
    )


def run_counts_with_allowed_lateness(
    job: Job,
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    delay: int,
    lateness: int,
    publish: BatchHandler,
) -> None:
    """Publish windows ``delay`` seconds after they end, and update them for late events for ``lateness`` more seconds.

    An event's lateness depends on the events that arrived before it, so batch boundaries do not matter as long
    as batches arrive in ``seq`` order. ``publish`` receives the ranges of all windows that are due or still
    within the allowed lateness, with ``on_time``, ``revisions``, their sum ``cnt``, and an ``is_news`` flag
    on rows that are new or changed since they were last published.
    """
    count_cols = ["on_time", "revisions"]

    def process_batch(new_events: DataFrame, batch: MicroBatch) -> None:
        lateness_spans = build_lateness_spans(
            with_max_seen_ts(new_events, start=batch.before),
            keys,
            windows,
            delay,
            lateness,
        )
        new_spans = lateness_spans.selectExpr("*", "1L AS arrivals")
        with cached(batch.resume("open_spans", new_spans)) as spans:
            last_published = windows.last_closed(batch.before - delay)
            first_updatable = (
                windows.last_closed(batch.before - delay - lateness) + windows.step
            )
            updatable_spans = clip_spans(spans, first_updatable, last_published)
            due_spans = clip_spans(
                spans,
                last_published + windows.step,
                windows.last_closed(batch.now - delay),
            )
            window_ranges = sum_overlapping_spans(
                updatable_spans.unionByName(due_spans.withColumn("arrivals", F.lit(1))),
                keys,
                windows,
            )
            derived_cols = {
                "cnt": F.expr("on_time + revisions"),
                "is_news": F.expr("arrivals > 0"),
            }
            publish(
                window_ranges.withColumns(derived_cols).drop("arrivals"), batch.batch_id
            )

            open_spans = _merged(
                spans.filter(f"last_end > {batch.now - delay - lateness}"),
                keys,
                count_cols,
            )
            batch.carry("open_spans", open_spans.selectExpr("*", "0L AS arrivals"))

    run_with_watermark(job, events, 0, process_batch)


def _merged(
    spans: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    return spans.groupBy(*keys, "first_end", "last_end").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
