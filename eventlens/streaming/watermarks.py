"""Event time and watermarks for Spark's built-in stateful operators: aggregations, sessions and joins.

The parser validates the timestamps of raw lines, so their events go straight to ``with_watermark``. Typed records may
have any ``ts``. Values of more than ten digits are *out of range*: they may overflow a timestamp and would make all
other events late. Those records go to a side table instead, and are aggregated on epoch seconds when the input ends.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import DAY, Windows, hour_end
from eventlens.operators.sequences import merge_sessions
from eventlens.operators.windows import explode_windows
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable, UpsertTable
from eventlens.sources.feeds import LAST_TIME
from eventlens.streaming.job import Job
from eventlens.streaming.marks import END_OF_TIME

# Spark's watermark starts at the epoch, so the timestamps of typed records are relative to a much earlier origin.
_ORIGIN = -1_000_000 * DAY
# Batch ID for the results of out-of-range records. It sorts after all other batches.
_LAST_BATCH = 2**31 - 1


def with_watermark(job: Job, events: DataFrame, delay: int) -> DataFrame:
    """Add ``event_time`` to a feed's events, with a watermark ``delay`` seconds behind the latest event or heartbeat.

    Filter the events first: Spark would push a later filter below the watermark, where it drops the heartbeats.
    """
    return _with_watermark(job, events, delay, origin=0)


def repartition_by_key_and_hour(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition events by key and hour before a high-cardinality aggregation.

    Spark aggregates or sorts each input partition in memory before the shuffle, regardless of its size.
    Repartitioning balances the sizes, keeps mergeable events co-located and splits hot keys by hour.
    """
    return events.repartition(*keys, hour_end())


def time_window(windows: Windows, origin: int = 0) -> Column:
    """Return the ``window`` grouping column for an ``event_time`` that is relative to ``origin``."""
    size, step, start = (
        f"{seconds} seconds"
        for seconds in (windows.size, windows.step, -origin % windows.step)
    )
    return F.window("event_time", size, step, start)


def with_window_end(aggregates: DataFrame, origin: int = 0) -> DataFrame:
    """Replace the ``window`` column with ``window_end`` in epoch seconds."""
    return aggregates.selectExpr(
        f"unix_seconds(window.end) + {origin} AS window_end", "*"
    ).drop("window")


def count_in_windows(
    watermarked_df: DataFrame, keys: Sequence[Column | str], windows: Windows
) -> DataFrame:
    """Count the rows of a watermarked stream per window and key, returning ``window, keys..., cnt``.

    Spark keeps state for every key and open window. If there are many, use ``streaming.panes``.
    """
    return watermarked_df.groupBy(time_window(windows), *keys).agg(
        F.expr("count(*) AS cnt")
    )


def run_window_aggregation(
    job: Job,
    records: DataFrame,
    windows: Windows,
    delay: int,
    aggregate: Callable[[DataFrame, Column], DataFrame],
    output: AppendTable | UpsertTable,
) -> None:
    """Aggregate typed records per window, including those with out-of-range timestamps.

    ``aggregate`` groups rows by the given column, which is named ``window``. An append table receives
    each window when it closes, an upsert table whenever it changes.
    """
    # A window may straddle the ten-digit limit. Both paths get all its records, and its end determines which writes it.
    out_of_range = job.set_aside(
        records.filter(f"NOT {_in_time_range_sql('ts', -windows.size)}"), "strays"
    )
    watermarked_df = _with_watermark(
        job, records.filter(_in_time_range_sql("ts", windows.size)), delay, _ORIGIN
    )
    job.run(
        with_window_end(
            aggregate(watermarked_df, time_window(windows, _ORIGIN)), _ORIGIN
        ),
        lambda results, batch_id: output.write(
            results.filter(_in_time_range_sql("window_end")), batch_id
        ),
        output_mode="update" if isinstance(output, UpsertTable) else "append",
    )
    if job.has_ended and not out_of_range.read().isEmpty():
        spans = out_of_range.read().withColumns(
            {"first_end": windows.first_end(), "last_end": windows.last_end()}
        )
        results = aggregate(
            explode_windows(spans.filter("first_end <= last_end"), windows),
            F.expr("window_end AS window"),
        )
        results = results.withColumnRenamed("window", "window_end")
        output.write(
            results.filter(f"NOT {_in_time_range_sql('window_end')}"), _LAST_BATCH
        )


def run_session_aggregation(
    job: Job,
    records: DataFrame,
    keys: Sequence[str],
    gap: int,
    delay: int,
    count_exprs: Sequence[str],
    output: AppendTable,
) -> None:
    """Write ``keys..., first_ts, last_ts`` and the additive SQL ``count_exprs`` per session, even if out of range."""
    aggregates = [
        F.expr(sql)
        for sql in ("min(ts) AS first_ts", "max(ts) AS last_ts", *count_exprs)
    ]
    out_of_range = job.set_aside(
        records.filter(f"NOT {_in_time_range_sql('ts')}"), "strays"
    )
    watermarked_df = repartition_by_key_and_hour(
        _with_watermark(job, records.filter(_in_time_range_sql("ts")), delay, _ORIGIN),
        keys,
    )
    closed_sessions = watermarked_df.groupBy(
        *keys, F.session_window("event_time", f"{gap} seconds")
    ).agg(*aggregates)

    # A session near the ten-digit limit may continue in the out-of-range records.
    unfinished = job.state(AppendTable, "unfinished", output.schema)
    is_finished = F.expr(
        f"{_in_time_range_sql('first_ts', -gap)} AND {_in_time_range_sql('last_ts', -gap)}"
    )

    def write_sessions(sessions: DataFrame, batch_id: int) -> None:
        with cached(sessions):
            output.write(sessions.filter(is_finished), batch_id)
            if not sessions.filter(~is_finished).isEmpty():
                unfinished.write(sessions.filter(~is_finished), batch_id)

    job.run(closed_sessions, write_sessions, rows_per_event=1)
    if job.has_ended:
        partial_sessions = (
            out_of_range.read()
            .groupBy(*keys, "ts")
            .agg(*aggregates)
            .drop("ts")
            .unionByName(unfinished.read())
        )
        if not partial_sessions.isEmpty():
            output.write(merge_sessions(partial_sessions, keys, gap), _LAST_BATCH)


def _in_time_range_sql(time_col: str, margin: int = 0) -> str:
    return f"({time_col} BETWEEN {-LAST_TIME - margin} AND {LAST_TIME + margin})"


def _with_watermark(job: Job, events: DataFrame, delay: int, origin: int) -> DataFrame:
    if delay < 0:
        raise ValueError(f"The wait must be zero or more, not {delay}")
    seconds_sql = (
        f"IF(is_mark, least(greatest(ts, {origin}), {END_OF_TIME}), ts) - {origin}"
    )
    timestamped_df = job.with_marks(events).withColumn(
        "event_time", F.expr(f"timestamp_seconds({seconds_sql})")
    )
    # Joins drop rows exactly at the watermark; the extra millisecond prevents equal timestamps from being late.
    delay_threshold = f"{delay * 1000 + 1} milliseconds"
    # event_time is never negative, but referencing it blocks predicate pushdown, so heartbeats reach the watermark.
    is_event = "NOT is_mark OR unix_seconds(event_time) < 0"
    return (
        timestamped_df.withWatermark("event_time", delay_threshold)
        .filter(is_event)
        .drop("is_mark")
    )
