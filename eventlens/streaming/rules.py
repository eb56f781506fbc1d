"""Run a batch event-sequence operator on a stream, with the same results.

A result is *final* once the watermark has passed the last time at which an event could change it. Each
micro-batch applies the operator to the buffered events, publishes the newly finalized results, and
retains only the recent events in state.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventlens.session import cached
from eventlens.streaming.clock import MicroBatch, run_with_watermark
from eventlens.streaming.job import BatchHandler, Job


@dataclass(frozen=True)
class Rule:
    """A batch operator and the metadata needed to run it on a stream."""

    apply: Callable[[DataFrame], DataFrame]
    decided_at: str
    """SQL expression over a result row, giving the latest event time that can affect it."""
    memory: int
    """State retention: a result depends on no event more than this many seconds before ``decided_at``."""
    unspent: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    """For rules that consume events: given the events and finalized results, return the unconsumed events."""
    takes_late_events: bool = False
    """Whether to evaluate late events against the buffered ones. Requires every finalized event to be consumed."""


def run_rule(
    job: Job,
    events: DataFrame,
    rule: Rule,
    delay: int,
    publish: BatchHandler,
    inputs: Sequence[str] = ("true",),
) -> None:
    """Publish each result of ``rule`` once, allowing events to arrive up to ``delay`` seconds out of order."""

    def process_batch(new_events: DataFrame, batch: MicroBatch) -> None:
        buffered_events = batch.resume(
            "open_events",
            new_events if rule.takes_late_events else batch.on_time(new_events),
        )
        finalized = rule.apply(buffered_events.filter(f"ts < {batch.now}")).filter(
            f"({rule.decided_at}) < {batch.now}"
        )
        if not rule.takes_late_events:
            finalized = finalized.filter(f"({rule.decided_at}) >= {batch.before}")
        recent_events = buffered_events.filter(f"ts >= {batch.now - rule.memory}")
        with cached(finalized) if rule.unspent else nullcontext():
            publish(finalized, batch.batch_id)
            batch.carry(
                "open_events",
                (
                    rule.unspent(recent_events, finalized)
                    if rule.unspent
                    else recent_events
                ),
            )

    run_with_watermark(job, events, delay, process_batch, inputs=inputs)
