"""Event lateness, evaluated per row in arrival order so that it does not depend on batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import quote_columns
from eventlens.functions.times import Windows
from eventlens.operators.joins import lookup_join
from eventlens.operators.ordered import ARRIVAL_ORDER, Ordered, max_before, min_before
from eventlens.operators.windows import sum_overlapping_spans, explode_windows
from eventlens.session import materialize


def with_max_seen_ts(
    events: DataFrame, keys: Sequence[str] = (), start: int | None = None
) -> DataFrame:
    """Add ``clock``: the maximum ``ts`` seen before each event arrived, with ``start`` as an optional lower bound."""
    scanned = Ordered.by(events, keys, ARRIVAL_ORDER).scan(clock=max_before("ts"))
    return (
        scanned if start is None else scanned.derive(clock=f"greatest(clock, {start})")
    ).rows


def build_lateness_spans(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    watermark_delay: int,
    allowed_lateness: int,
) -> DataFrame:
    """Build spans (see ``operators.windows``) that count events as ``on_time`` or as ``revisions``.

    A window is emitted when the ``clock`` column reaches its end plus ``watermark_delay``, and accepts late updates
    for another ``allowed_lateness`` seconds. A single event can be dropped from its first windows, update the next
    ones and be on time for the last ones.
    """
    first_open = windows.first_end(
        f"greatest(ts, clock - {watermark_delay + allowed_lateness})"
    ).alias("first_open")
    first_unpublished = windows.first_end(
        f"greatest(ts, clock - {watermark_delay})"
    ).alias("first_unpublished")
    counts = events.groupBy(
        *keys, first_open, first_unpublished, windows.last_end().alias("last_end")
    ).count()
    late_span = (
        f"first_open, least(first_unpublished - {windows.step}, last_end), 0L, count"
    )
    on_time_span = "first_unpublished, last_end, count, 0L"
    spans = f"stack(2, {late_span}, {on_time_span}) AS (first_end, last_end, on_time, revisions)"
    return counts.selectExpr(*quote_columns(keys), spans).filter(
        "first_end <= last_end"
    )


def count_late_drops(
    events: DataFrame, windows: Windows, watermark_delay: int
) -> DataFrame:
    """Count the events that arrive before and after each window closes, as ``window_end, kept, dropped``.

    A window closes when the first event at least ``watermark_delay`` past its end arrives. That gives one ``seq``
    per window, so the events can be joined to a small lookup table instead of being sorted.
    """
    window_ends = windows.first_end().alias("first_end"), windows.last_end().alias(
        "last_end"
    )
    event_spans = events.select("seq", "ts", *window_ends)
    closures = materialize(
        _find_window_closures(event_spans, windows, watermark_delay), "closings"
    )

    def select_late_rows(df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, closures.drop("cnt"), ["window_end"])
            .filter("seq > closed_at")
            .drop("closed_at")
        )

    # Windows close in order, so an event that is on time for its first window is on time for all of them.
    late_events = select_late_rows(
        event_spans.withColumn("window_end", F.col("first_end"))
    )
    dropped = select_late_rows(
        explode_windows(
            late_events.drop("window_end").filter("first_end <= last_end"), windows
        )
    )
    return closures.join(
        dropped.groupBy("window_end").count(), "window_end", "left"
    ).selectExpr(
        "window_end",
        "cnt - coalesce(count, 0) AS kept",
        "coalesce(count, 0) AS dropped",
    )


def _find_window_closures(
    event_spans: DataFrame, windows: Windows, watermark_delay: int
) -> DataFrame:
    """Return ``window_end, cnt, closed_at`` for each non-empty window; ``closed_at`` is null if it stays open."""
    last_closed_end = (
        windows.first_end(f"ts - {watermark_delay}") - windows.step
    ).alias("window_end")
    panes = event_spans.groupBy("first_end", "last_end", last_closed_end).agg(
        F.expr("min(seq) AS seq"), F.expr("count(*) AS cnt")
    )
    panes = materialize(panes, "panes")

    totals = explode_windows(
        sum_overlapping_spans(
            panes.select("first_end", "last_end", "cnt"), [], windows
        ),
        windows,
    )
    closing_seqs = panes.groupBy("window_end").agg(F.expr("min(seq) AS seq"))
    timeline = totals.join(closing_seqs, "window_end", "full").selectExpr(
        "*", "-window_end AS age"
    )
    # An event that closes one window also closes all earlier ones.
    reverse_scan = (
        Ordered.by(timeline, [], ["age"]).scan(later_seq=min_before("seq")).rows
    )
    return reverse_scan.filter("cnt > 0").selectExpr(
        "window_end", "cnt", "least(seq, later_seq) AS closed_at"
    )
