"""Compare sliding-window counts and rankings with a brute-force count of each window."""

import random
from collections import Counter

import pytest

from eventlens.functions.times import Windows
from eventlens.operators import windows as sliding
from eventlens.operators.lateness import count_late_drops
from eventlens.operators.ranking import (
    compute_changelog,
    materialize_changelog,
    top_n,
    top_per_window,
)
from tests.support import make_df, sort_rows, collect_sorted

SCHEMA = "key BIGINT, member BIGINT, ts BIGINT"
WINDOW_CONFIGS = [
    Windows(10, 10),
    Windows(12, 3),
    Windows(25, 10),
    Windows(3, 10),
    Windows(101, 2),
]


def events(windows, keys):
    """Generate events around the epoch and around a later boundary where running sums reset."""
    rng = random.Random(windows.size)
    base_times = [0, 4096 * windows.step]
    return [
        (
            rng.choice(keys),
            rng.randrange(4),
            rng.choice(base_times) + rng.randrange(-60, 60),
        )
        for _ in range(300)
    ]


def expected_window_ends(windows, ts):
    return [
        start + windows.size
        for start in range(ts - windows.size + 1, ts + 1)
        if start % windows.step == 0
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
def test_counts(spark, windows):
    rows = events(windows, [1, 1, 2, None])
    expected = Counter(
        (end, key) for key, _, ts in rows for end in expected_window_ends(windows, ts)
    )

    counts_df = sliding.windowed_count(make_df(spark, rows, SCHEMA), ["key"], windows)

    assert collect_sorted(counts_df) == sort_rows(
        (*group, count) for group, count in expected.items()
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
def test_distinct_counts(spark, windows):
    rows = events(windows, [1, 1, 2, None])
    distinct_members = {
        (end, key, member)
        for key, member, ts in rows
        for end in expected_window_ends(windows, ts)
    }
    expected = Counter((end, key) for end, key, _ in distinct_members)

    spans_df = sliding.build_distinct_count_spans(
        make_df(spark, rows, SCHEMA), ["key"], windows, "member", "members"
    )
    counts_df = sliding.explode_windows(
        sliding.sum_overlapping_spans(spans_df, ["key"], windows), windows
    )

    assert collect_sorted(counts_df) == sort_rows(
        (*group, count) for group, count in expected.items()
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
def test_pruned_ranking_preserves_top_n(spark, windows):
    rows = events(windows, range(-20, 20))
    counts = Counter(
        (end, key) for key, _, ts in rows for end in expected_window_ends(windows, ts)
    )
    rank_by_window, expected = Counter(), []
    for (end, key), count in sorted(
        counts.items(), key=lambda item: (-item[1], item[0])
    ):
        rank_by_window[end] += 1
        if rank_by_window[end] <= 2:
            expected.append((end, rank_by_window[end], key, count))

    span_totals_df = sliding.sum_overlapping_spans(
        sliding.build_count_spans(make_df(spark, rows, SCHEMA), ["key"], windows),
        ["key"],
        windows,
    )

    assert collect_sorted(
        top_per_window(span_totals_df, windows, "cnt", "key", 2)
    ) == sorted(expected)


@pytest.mark.concurrent
@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
@pytest.mark.parametrize("wait", [0, 7])
def test_late_drops(spark, windows, wait):
    rng = random.Random(wait)
    event_times = sorted(
        (ts for _, _, ts in events(windows, [1])),
        key=lambda ts: ts + rng.choice([0, 0, 3, 30]),
    )
    totals, dropped = Counter(), Counter()
    for seq, ts in enumerate(event_times):
        totals.update(expected_window_ends(windows, ts))
        dropped.update(
            end
            for end in expected_window_ends(windows, ts)
            if max(event_times[: seq + 1]) >= end + wait
        )

    counts_df = count_late_drops(
        make_df(spark, list(enumerate(event_times)), "seq BIGINT, ts BIGINT"),
        windows,
        wait,
    )

    assert dropped
    assert collect_sorted(counts_df) == sorted(
        (end, total - dropped[end], dropped[end]) for end, total in totals.items()
    )


def test_top_n_with_large_n(spark, sliced):
    scores_df = spark.range(3000).selectExpr(
        "0 AS board", "id AS key", "id % 2 AS score"
    )

    ranking_df = top_n(scores_df, ["board"], "score", "key", 1600)

    assert [row[2] for row in collect_sorted(ranking_df)] == [
        *range(1, 3000, 2),
        *range(0, 200, 2),
    ]


def test_changelog_materializes_to_new_snapshot(spark):
    empty_df = spark.range(0)
    old_df = spark.range(0, 3)
    new_df = spark.range(2, 4)

    assert collect_sorted(compute_changelog(old_df, new_df)) == [
        (0, False),
        (1, False),
        (3, True),
    ]
    assert collect_sorted(
        materialize_changelog(
            compute_changelog(empty_df, old_df).union(compute_changelog(old_df, new_df))
        )
    ) == collect_sorted(new_df)


def test_window_spec_is_parsed_and_validated():
    assert Windows.parse("60") == Windows(60, 60)
    with pytest.raises(ValueError):
        Windows.parse("60/0")
