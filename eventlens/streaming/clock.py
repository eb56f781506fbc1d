"""Event-time watermarks for jobs that run batch operators on each micro-batch.

Spark's per-key stateful operators send all rows for a key to one task, and its sliding windows duplicate
each row into every overlapping window. Jobs for which both are too expensive run batch operators inside
``foreachBatch`` and persist pending rows in a state table between batches.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.files import Folder
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable, SnapshotTable
from eventlens.sources.feeds import LAST_TIME
from eventlens.streaming.job import Job
from eventlens.streaming.marks import END_OF_TIME

# Sentinel watermarks for before the first event and after the last, with headroom to avoid BIGINT overflow.
_NOT_STARTED, _FINISHED = -(2**62), 2**62

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch in which the watermark advances from ``before`` to ``now``.

    All events with a timestamp below the watermark are assumed to have arrived.
    """

    job: Job
    batch_id: int
    before: int
    now: int
    has_late_events: bool

    def on_time(
        self, events: DataFrame, useful_until: Column | None = None
    ) -> DataFrame:
        """Return the events that can still affect a result, and write the rest to the ``late`` output."""
        if not self.has_late_events:
            return events
        is_late = (F.col("ts") if useful_until is None else useful_until) < self.before
        self.job.table(AppendTable, "late", events.schema).write(
            events.filter(is_late), self.batch_id
        )
        return events.filter(~is_late)

    def resume(self, name: str, new_df: DataFrame) -> DataFrame:
        """Union ``new_df`` with the rows last saved to the state table ``name``."""
        if self.batch_id == 0 or self.before == _FINISHED:
            return new_df
        return new_df.unionByName(
            self.job.state(SnapshotTable, name, new_df.schema).read(
                before=self.batch_id
            )
        )

    def carry(self, name: str, state_df: DataFrame) -> None:
        """Save ``state_df`` for later batches, replacing the contents of the state table ``name``."""
        if self.now != _FINISHED:
            self.job.state(SnapshotTable, name, state_df.schema).write(
                state_df, self.batch_id
            )


def run_with_watermark(
    job: Job,
    events: DataFrame,
    delay_seconds: int,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    *,
    inputs: Sequence[str] = ("true",),
    wall_clock: bool = False,
) -> None:
    """Run ``process_batch`` on each micro-batch, with a watermark ``delay_seconds`` behind the max event time.

    If the events come from multiple feeds, ``inputs`` holds one SQL predicate per feed, and the watermark
    follows the slowest. With ``wall_clock`` it also advances with processing time.
    """
    if delay_seconds < 0:
        raise ValueError(f"The wait must be zero or more, not {delay_seconds}")
    watermark_store = _WatermarkStore(Folder(job.spark, job.checkpoint.child("clock")))
    agg_exprs = [
        "min(ts) FILTER (WHERE NOT is_mark)",
        f"bool_or(is_mark AND ts = {END_OF_TIME})",
    ]
    # A timestamp in the wrong unit must not make all other events late; its results are deferred until end of input.
    agg_exprs += [
        f"max(ts) FILTER (WHERE is_mark OR ({predicate}) AND ts <= {LAST_TIME})"
        for predicate in inputs
    ]

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        before, max_times = watermark_store.before(batch_id) or (
            _NOT_STARTED,
            [_NOT_STARTED] * len(inputs),
        )
        with cached(batch_df):
            min_ts, has_ended, *batch_max_times = batch_df.selectExpr(
                *agg_exprs
            ).first()
            max_times = [
                old if new is None else max(old, new)
                for old, new in zip(max_times, batch_max_times)
            ]
            watermark = (
                _FINISHED if has_ended else max(before, min(max_times) - delay_seconds)
            )
            batch = MicroBatch(
                job,
                batch_id,
                before,
                watermark,
                has_late_events=min_ts is not None and min_ts < before,
            )
            process_batch(batch_df.filter("NOT is_mark").drop("is_mark"), batch)
        watermark_store.save(batch_id, watermark, max_times)
        watermark_label = {_NOT_STARTED: "not started", _FINISHED: "end of input"}.get(
            watermark, watermark
        )
        _log.info(
            "%s: batch %d is written; event clock: %s",
            job.output.path,
            batch_id,
            watermark_label,
        )

    job.run(job.with_marks(events, wall_clock=wall_clock), on_batch)


class _WatermarkStore:
    """Checkpoints the watermark and each input's max event time per batch, so retries start from the same state."""

    def __init__(self, directory: Folder):
        self._folder = directory

    def before(self, batch_id: int) -> tuple[int, list[int]] | None:
        previous_ids = self._folder.numbers("after-*", batch_id)
        if not previous_ids:
            return None
        state = json.loads(self._folder.read_text(f"after-{previous_ids[-1]}"))
        return state["clock"], state["reached"]

    def save(self, batch_id: int, watermark: int, max_times: list[int]) -> None:
        self._folder.publish_text(
            f"after-{batch_id}", json.dumps({"clock": watermark, "reached": max_times})
        )
        self._folder.discard(f"after-{batch_id - 2}")
