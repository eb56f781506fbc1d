"""Test that pre-epoch, millisecond and microsecond timestamps are counted as epoch seconds without disrupting jobs."""

import pytest

from eventlens.jobs import traffic
from eventlens.sources.feeds import LAST_TIME
from eventlens.sources.tables import BEHAVIOR_EVENTS
from eventlens.streaming.job import Job, Mode
from tests.awkward import MIDNIGHT
from tests.support import (
    assert_matches_sql,
    write_stream_file,
    collect_sorted,
    write_tables,
)
from tests.test_definitions import QUERIES, get_reference_sql

BASE_TIMESTAMPS = [
    0,
    -100_000,
    MIDNIGHT,
    LAST_TIME,
    -LAST_TIME,
    MIDNIGHT * 10**3,
    MIDNIGHT * 10**6,
    -MIDNIGHT * 10**6,
]
TIMESTAMPS = [
    base_ts + offset
    for base_ts in BASE_TIMESTAMPS
    for offset in (-5000, -1801, -1, 0, 0, 1, 1801, 3602, 900_000)
]

EXACT_VISITORS_SQL = """
    SELECT window_end, count(*) AS views, count(DISTINCT user_id) AS visitors
    FROM (SELECT *, unnest(range(floor(ts / 300)::BIGINT * 300 + 3600, ts, -300)) AS window_end FROM behavior_events)
    GROUP BY ALL"""


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("strays"),
        behavior_events=[
            (seq, 1, seq % 2, 1, "pv", ts) for seq, ts in enumerate(TIMESTAMPS)
        ],
        market_events=[(1, "CLICK", "store", ts * 1000, 0) for ts in TIMESTAMPS],
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name",
    [
        "stream_tumbling_count",
        "stream_sliding_count",
        "stream_user_sessions",
        "stream_dedup_channel_counts",
        "stream_unique_visitors_approx",
        "topn_report",
        "hot_items_sql",
        "with_event_time",
    ],
)
def test_results_match_reference_sql(spark, data, name):
    sql = (
        EXACT_VISITORS_SQL
        if name == "stream_unique_visitors_approx"
        else get_reference_sql(name)
    )

    assert_matches_sql(QUERIES[name](spark, data), sql, data)


def test_millisecond_timestamp_does_not_make_other_events_late(spark, tmp_path):
    for seq, ts in enumerate([MIDNIGHT * 1000, -4000, 10]):
        write_stream_file(tmp_path / "in", [(seq, 1, 1, 1, "pv", ts)], BEHAVIOR_EVENTS)
    job = Job(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        mode=Mode.FINISH,
        files_per_batch=1,
    )

    assert collect_sorted(traffic.count_events(job, keys=())) == [
        (-3600, 1),
        (3600, 1),
        (MIDNIGHT * 1000 + 3600, 1),
    ]
