"""Test burst detection on long event sequences against a Python reference implementation."""

import random
from itertools import accumulate

import pytest

from eventlens.functions.times import DAY
from eventlens.operators.sequences import find_bursts
from tests.support import make_df, collect_sorted


def reference_bursts(events: list[tuple[int, bool]], interval: int) -> list[tuple]:
    bursts, burst = [], []
    for ts, is_match in [*events, (events[-1][0] + interval + 1, False)]:
        if burst and ts > burst[0] + interval:
            bursts.append((burst[0], burst[-1], len(burst)))
            burst = []
        burst = [*burst, ts] if is_match else []
    return [burst for burst in bursts if burst[2] >= 2]


@pytest.mark.concurrent
@pytest.mark.parametrize("interval", [0, 2, 7, 1500])
def test_bursts_match_reference_across_block_boundaries(spark, interval):
    rng = random.Random(interval)
    gaps = rng.choices(
        [0, 1, interval // 2, interval, interval + 1, 5000],
        [100, 400, 300, 300, 3, 1],
        k=12_000,
    )
    events = [(ts, rng.random() > 0.001) for ts in accumulate(gaps, initial=-9000)]
    rows = [(1, seq, *event) for seq, event in enumerate(events)]
    events_df = make_df(spark, rows, "key INT, seq BIGINT, ts BIGINT, ok BOOLEAN")

    assert collect_sorted(
        find_bursts(events_df, ["key"], "ok", interval).drop("key")
    ) == reference_bursts(events, interval)


def test_splits_week_of_continuous_failures_into_bursts(spark):
    events_df = spark.range(7 * DAY).selectExpr("1 AS key", "id AS seq", "id + 1 AS ts")

    bursts_df = find_bursts(events_df, ["key"], "true", 2)

    stats_df = bursts_df.selectExpr(
        "first_ts % 3 AS phase", "last_ts - first_ts AS span", "event_count"
    )
    assert collect_sorted(stats_df.groupBy(*stats_df.columns).count()) == [
        (1, 2, 3, 7 * DAY // 3)
    ]
