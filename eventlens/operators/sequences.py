"""Pattern matching over each key's event sequence.

Events are ordered by ``ts``, then ``seq``, unless stated otherwise. A condition that evaluates to
null is treated as false. Time bounds are in seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import (
    Expression,
    as_column,
    to_sql_column_list,
    quote_columns,
)
from eventlens.operators.ordered import (
    EVENT_ORDER,
    Ordered,
    next_non_null,
    max_before,
    previous_non_null,
)

# Minimum time block size for burst detection. Blocks grow to fit a longer burst interval.
_BURST_BLOCK_SECONDS = 1024


def find_adjacent_pairs(
    events: DataFrame,
    keys: Sequence[str],
    first: Expression,
    second: Expression,
    within: int,
    *,
    inclusive: bool = False,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Find each ``first`` event immediately followed by a ``second`` event, less than ``within`` seconds apart.

    Pairs may overlap. Returns ``keys..., first_seq, second_seq, first_ts, second_ts``.
    """
    flagged = _select_with_flags(events, keys, is_first=first, is_second=second)
    pairs = (
        Ordered.by(flagged, keys, order)
        .scan(before=previous_non_null("struct(is_first, seq, ts)"))
        .rows
    )
    return pairs.filter(
        f"is_second AND before.is_first AND abs(ts - before.ts) < {within + inclusive}"
    ).selectExpr(
        *quote_columns(keys),
        "before.seq AS first_seq",
        "seq AS second_seq",
        "before.ts AS first_ts",
        "ts AS second_ts",
    )


def find_consecutive_events(
    events: DataFrame,
    keys: Sequence[str],
    condition: Expression,
    length: int,
    within: int,
    *,
    inclusive: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find runs of ``length`` consecutive events that match ``condition`` and span less than ``within`` seconds.

    Matches may overlap. Returns ``keys..., first_seq, last_seq, first_ts, last_ts`` and ``events``, an
    array with the ``seq``, ``ts`` and ``keep`` columns of each event.
    """
    if length < 2:
        raise ValueError(f"A run needs at least two events, not {length}")
    event_struct = (
        f"struct(passes, struct({to_sql_column_list(['seq', 'ts', *keep])}) AS event)"
    )
    with_history = (
        Ordered.by(_select_with_flags(events, [*keys, *keep], passes=condition), keys)
        .trail("earlier", event_struct, length - 1)
        .rows
    )
    runs = with_history.filter(
        f"passes AND size(earlier) = {length - 1} AND array_min(earlier.passes)"
        f" AND ts - get(earlier, 0).event.ts < {within + inclusive}"
    )
    return runs.selectExpr(
        *quote_columns(keys),
        "get(earlier, 0).event.seq AS first_seq",
        "seq AS last_seq",
        "get(earlier, 0).event.ts AS first_ts",
        "ts AS last_ts",
        f"array_append(earlier, {event_struct}).event AS events",
    )


def followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Expression,
    then: Expression,
    within: int,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Match each ``first`` event to the next ``then`` event, if it occurs less than ``within`` seconds later.

    Other events may occur in between, and several ``first`` events may match the same ``then`` event. Returns
    ``keys..., seq, ts, then_ts``; ``then_ts`` is null if there is no match within the time limit.
    """
    flagged = _select_with_flags(
        events.filter(as_column(first) | as_column(then)),
        keys,
        is_first=first,
        is_then=then,
    )
    scanned = (
        Ordered.by(flagged, keys)
        .scan(then_ts=next_non_null("IF(is_then, ts, NULL)"))
        .rows
    )
    then_ts_sql = f"IF(then_ts - ts < {within + inclusive}, then_ts, NULL) AS then_ts"
    return scanned.filter("is_first").selectExpr(
        *quote_columns(keys), "seq", "ts", then_ts_sql
    )


def track_open_state(
    events: DataFrame,
    keys: Sequence[str],
    is_open: Expression,
    is_close: Expression,
    timeout: int,
) -> DataFrame:
    """Track a per-key timer that an ``is_open`` event starts or resets and an ``is_close`` event stops.

    Returns ``keys..., seq, ts, is_open`` for both event types, ignoring all others. A closing event
    has ``opened_ts`` if it stopped a timer started at most ``timeout`` seconds earlier. An opening event
    has ``ended_ts`` if its timer was stopped or reset within ``timeout``.
    """
    flagged = _select_with_flags(
        events.filter(as_column(is_open) | as_column(is_close)), keys, is_open=is_open
    )
    scanned = (
        Ordered.by(flagged, keys)
        .scan(
            before=previous_non_null("struct(is_open, ts)"), next_ts=next_non_null("ts")
        )
        .rows
    )
    return scanned.selectExpr(
        *quote_columns(keys),
        "seq",
        "ts",
        "is_open",
        f"IF(NOT is_open AND before.is_open AND ts - before.ts <= {timeout}, before.ts, NULL) AS opened_ts",
        f"IF(is_open AND next_ts - ts <= {timeout}, next_ts, NULL) AS ended_ts",
    )


def find_bursts(
    events: DataFrame, keys: Sequence[str], condition: Expression, interval: int
) -> DataFrame:
    """Find bursts of two or more events matching ``condition``, as ``keys..., first_ts, last_ts, event_count``.

    A matching event starts a burst if none is open, and the burst lasts through its ``ts + interval``. Later
    matches join the burst without extending it, and any non-matching event in that period cancels it.
    """
    return group_into_bursts(
        find_burst_candidates(events, keys, condition, interval), keys, interval
    )


def find_burst_candidates(
    events: DataFrame, keys: Sequence[str], condition: Expression, within: int
) -> DataFrame:
    """Find events that match ``condition`` and are adjacent to another match at most ``within`` seconds away.

    Returns ``keys..., ts``, the ``gap`` since the previous event if it also matches, and ``stop``, the ``ts`` and
    ``seq`` of the next non-matching event.
    """
    scanned = Ordered.by(_select_with_flags(events, keys, passes=condition), keys).scan(
        before=previous_non_null("struct(passes, ts)"),
        after=next_non_null("struct(passes, ts)"),
        stop=next_non_null("IF(passes, NULL, struct(ts, seq))"),
    )
    with_gaps = scanned.derive(gap="IF(before.passes, ts - before.ts, NULL)").rows
    candidates = with_gaps.filter(
        f"passes AND (gap <= {within} OR after.passes AND after.ts - ts <= {within})"
    )
    return candidates.select(*keys, "ts", "gap", "stop")


def group_into_bursts(
    candidates: DataFrame, keys: Sequence[str], interval: int
) -> DataFrame:
    """Group the output of ``find_burst_candidates`` into bursts. Its ``within`` must be at least ``interval``.

    Each burst's start depends on the previous burst's start, which no window frame can express. Instead, the
    per-second counts of each run of matches are split into time blocks and folded in parallel. A block has only
    a few possible initial states. It is folded once for each, and only those summaries are chained across blocks.
    """
    block_size = max(_BURST_BLOCK_SECONDS, interval + 1)
    run_keys = [*keys, "stop"]
    per_second_counts = (
        candidates.groupBy(*run_keys, "ts")
        .count()
        .selectExpr(
            *quote_columns(run_keys),
            f"ts - pmod(ts, {block_size}) AS block",
            "struct(ts, count) AS second",
        )
    )
    # The blocks are used twice. Both branches reuse this shuffle, so the events are sorted only once.
    blocks = per_second_counts.repartition(*run_keys, "block").groupBy(
        *run_keys, "block"
    )
    blocks = blocks.agg(F.expr("sort_array(collect_list(second)) AS seconds"))

    def build_next_start_sql(start: str, ts: str) -> str:
        return f"IF({ts} <= {start} + {interval}, {start}, {ts})"

    def build_running_starts_sql(
        items: str, initial_start: str, next_start: str
    ) -> str:
        """Build SQL for the latest burst start before each item and after the last one.

        ``next_start`` may reference ``item`` and ``starts``.
        """
        return f"aggregate({items}, array({initial_start}), (starts, item) -> array_append(starts, {next_start}))"

    current_start = "element_at(starts, -1)"
    last_start = f"aggregate(slice(seconds.ts, i + 1, {block_size}), t, (start, ts) -> {build_next_start_sql('start', 'ts')})"
    transitions = f"transform(slice(seconds.ts, 1, {interval + 1}), (t, i) -> struct(t AS first, {last_start} AS last))"
    is_near_boundary = f"seconds[0].ts - block < {interval} OR element_at(seconds, -1).ts - block >= {block_size - interval}"
    summaries = blocks.filter(is_near_boundary).groupBy(*run_keys)
    summaries = summaries.agg(
        F.expr(
            f"sort_array(collect_list(struct(block, {transitions} AS ways))) AS outcomes"
        )
    )
    selected_transition = f"get(filter(item.ways, way -> (way.first <= {current_start} + {interval}) IS NOT TRUE), 0)"
    carried_starts = build_running_starts_sql(
        "outcomes",
        "bigint(NULL)",
        f"coalesce({selected_transition}.last, {current_start})",
    )
    initial_states = summaries.selectExpr(
        *quote_columns(run_keys),
        f"inline(arrays_zip(outcomes.block, {carried_starts})) AS (block, carried)",
    )

    join_key = F.struct(*run_keys, "block")
    joined = blocks.join(
        initial_states.select(join_key.alias("of_block"), "carried"),
        join_key == F.col("of_block"),
        "left",
    )
    burst_starts = f"slice({build_running_starts_sql('seconds', 'carried', build_next_start_sql(current_start, 'item.ts'))}, 2, {block_size})"
    return (
        joined.selectExpr(
            *quote_columns(run_keys),
            f"inline(arrays_zip(seconds, {burst_starts})) AS (second, first_ts)",
        )
        .filter(f"stop IS NULL OR stop.ts > first_ts + {interval}")
        .groupBy(*keys, "first_ts")
        .agg(
            F.expr("max(second.ts) AS last_ts"),
            F.expr("sum(second.count) AS event_count"),
        )
        .filter("event_count >= 2")
    )


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Merge disjoint partial sessions ``keys..., first_ts, last_ts`` that are at most ``gap`` seconds apart.

    All other columns are summed.
    """
    count_cols = [
        name
        for name in partial_sessions.columns
        if name not in (*keys, "first_ts", "last_ts")
    ]
    with_starts = (
        Ordered.by(partial_sessions, keys, ["first_ts"])
        .scan(last_seen=previous_non_null("last_ts"))
        .derive(
            own_start=f"IF(try_subtract(first_ts, last_seen) <= {gap}, NULL, first_ts)"
        )
        .scan(earlier_start=previous_non_null("own_start"))
    )
    sessions = with_starts.rows.groupBy(
        *keys, F.expr("coalesce(own_start, earlier_start) AS first_ts")
    )
    return sessions.agg(
        F.expr("max(last_ts) AS last_ts"),
        *(F.sum(name).alias(name) for name in count_cols),
    )


def compute_funnel_depth(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Expression],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return ``keys..., depth``: the number of ``steps`` completed in order, for keys that completed the first.

    Other events may occur between the steps, and there is no time limit.
    """
    step_flags = {
        f"step_{step_no}": as_column(step).eqNullSafe(True)
        for step_no, step in enumerate(steps, 1)
    }
    flagged = (
        events.withColumns(step_flags)
        .select(*keys, *order, *step_flags)
        .filter(" OR ".join(step_flags))
    )
    ordered = Ordered.by(flagged, keys, order).derive(depth="int(step_1)")
    for step_no in range(2, len(steps) + 1):
        next_depth = f"IF(step_{step_no} AND reached = {step_no - 1}, {step_no}, depth)"
        ordered = ordered.scan(reached=max_before("depth")).derive(depth=next_depth)
    return (
        ordered.rows.filter("depth > 0")
        .groupBy(*keys)
        .agg(F.expr("max(depth) AS depth"))
    )


def count_transitions(
    events: DataFrame, keys: Sequence[str], state_col: str, within: int
) -> DataFrame:
    """Count changes of ``state_col`` between a key's consecutive events less than ``within`` seconds apart.

    Returns ``origin, target, cnt``.
    """
    visits = events.selectExpr(
        *quote_columns(keys), "ts", "seq", f"`{state_col}` AS target"
    )
    pairs = (
        Ordered.by(visits, keys)
        .scan(before=previous_non_null("struct(target, ts)"))
        .rows
    )
    transitions = pairs.filter(f"before.target != target AND ts - before.ts < {within}")
    return transitions.groupBy(F.expr("before.target AS origin"), "target").agg(
        F.expr("count(*) AS cnt")
    )


def _select_with_flags(
    events: DataFrame, columns: Sequence[str], **conditions: Expression
) -> DataFrame:
    """Select ``columns``, ``ts``, ``seq`` and one non-null boolean flag per condition."""
    flags = [
        as_column(condition).eqNullSafe(True).alias(name)
        for name, condition in conditions.items()
    ]
    return events.select(*dict.fromkeys([*columns, "ts", "seq"]), *flags)
