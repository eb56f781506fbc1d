"""Sliding-window counts that avoid copying each event into every window that contains it.

A one-hour window with a five-second slide puts each event in 720 windows. Instead, events are first
aggregated into *spans*: a key, the ends of the first and last windows containing the events, and their counts.
Each span emits a positive delta at its start and a negative delta after its end. A running sum of the deltas
gives *segments*, ranges of consecutive windows in which a key's totals are constant. Per-window rows are
generated only after the last shuffle, so shuffle size does not depend on how much the windows overlap.

Spans and segments have the columns ``keys..., first_end, last_end`` and one column per count.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import (
    Expression,
    as_column,
    to_sql_column_list,
    quote_columns,
)
from eventlens.functions.times import Windows

# Running sums restart after this many windows, so a key's full history is never sorted in one task.
_WINDOWS_PER_BLOCK = 4096


def windowed_count(
    events: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Return ``window_end, keys..., cnt`` for each window and key with events. Null keys form their own group."""
    if windows.size == windows.step:
        return events.groupBy(windows.first_end().alias("window_end"), *keys).agg(
            F.expr("count(*) AS cnt")
        )
    return explode_windows(
        sum_overlapping_spans(build_count_spans(events, keys, windows), keys, windows),
        windows,
    )


def build_count_spans(
    events: DataFrame, keys: Sequence[str], windows: Windows, **counts: Expression
) -> DataFrame:
    """Aggregate events into spans. ``counts`` must be additive and defaults to ``cnt``, the event count."""
    aggregates = [
        as_column(count).alias(name)
        for name, count in (counts or {"cnt": "count(*)"}).items()
    ]
    window_ends = windows.first_end().alias("first_end"), windows.last_end().alias(
        "last_end"
    )
    return events.groupBy(*keys, *window_ends).agg(*aggregates)


def build_distinct_count_spans(
    events: DataFrame, keys: Sequence[str], windows: Windows, value_col: str, name: str
) -> DataFrame:
    """Build spans whose column ``name`` sums to the exact distinct count of ``value_col``.

    To avoid double counting, each occurrence of a value covers only the windows its previous occurrence does not.
    """
    occurrences = build_count_spans(events, [*keys, value_col], windows).drop("cnt")
    window_spec = Window.partitionBy(*keys, value_col, "block").orderBy(
        "last_end", "first_end"
    )
    first_uncovered_end = F.greatest(
        "first_end", F.lag("last_end").over(window_spec) + windows.step
    )
    return (
        split_spans(occurrences, windows, _windows_per_block(windows))
        .withColumn("first_end", first_uncovered_end)
        .groupBy(*keys, "first_end", "last_end")
        .agg(F.count("*").alias(name))
    )


def union_spans(*spans: DataFrame) -> DataFrame:
    """Union spans with different count columns so they can be summed together."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), spans
    )


def clip_spans(spans: DataFrame, first_end: int, last_end: int) -> DataFrame:
    """Clip each span to the inclusive range of window ends from ``first_end`` to ``last_end``."""
    if first_end > last_end:
        return spans.limit(0)
    clipped = {
        "first_end": f"greatest(first_end, {first_end})",
        "last_end": f"least(last_end, {last_end})",
    }
    return spans.withColumns(
        {name: F.expr(sql) for name, sql in clipped.items()}
    ).filter("first_end <= last_end")


def split_spans(
    spans: DataFrame, windows: Windows, windows_per_block: int
) -> DataFrame:
    """Split spans at the boundaries of blocks of consecutive windows. ``block`` is a block's first window end."""
    block_size = windows_per_block * windows.step
    first_block = f"first_end - pmod(first_end - {windows.size}, {block_size})"
    block_spans = spans.filter("first_end <= last_end").selectExpr(
        "*", f"explode(sequence({first_block}, last_end, {block_size}L)) AS block"
    )
    return block_spans.withColumns(
        {
            "first_end": F.expr("greatest(first_end, block)"),
            "last_end": F.expr(f"least(last_end, block + {block_size - windows.step})"),
        }
    )


def sum_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Sum overlapping spans into disjoint segments, dropping segments whose counts are all zero."""
    count_cols = [
        name for name in spans.columns if name not in (*keys, "first_end", "last_end")
    ]
    start_deltas = ", ".join(f"coalesce({name}, 0) AS {name}" for name in count_cols)
    end_deltas = ", ".join(f"-coalesce({name}, 0) AS {name}" for name in count_cols)
    delta_array = f"array(struct(first_end AS edge, {start_deltas}), struct(last_end + {windows.step} AS edge, {end_deltas}))"
    deltas = split_spans(spans, windows, _windows_per_block(windows)).select(
        *keys, "block", F.expr(f"inline({delta_array})")
    )

    window_spec = f"PARTITION BY {to_sql_column_list([*keys, 'block'])} ORDER BY edge"
    segments = deltas.selectExpr(
        *quote_columns(keys),
        "edge AS first_end",
        f"lead(edge) OVER ({window_spec}) - {windows.step} AS last_end",
        *(
            f"sum({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in count_cols
        ),
    )
    return segments.filter(
        f"first_end <= last_end AND ({' OR '.join(f'{name} != 0' for name in count_cols)})"
    )


def explode_windows(segments: DataFrame, windows: Windows) -> DataFrame:
    """Explode each segment into one row per window, with ``window_end`` as the first column."""
    window_end = (
        f"explode(sequence(first_end, last_end, {windows.step}L)) AS window_end"
    )
    return segments.selectExpr(window_end, "*").drop("first_end", "last_end")


def _windows_per_block(windows: Windows) -> int:
    return max(_WINDOWS_PER_BLOCK, windows.size // windows.step)
