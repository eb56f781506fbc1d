"""Test that sketch estimates match exact results within their documented error bounds."""

import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from eventlens.functions.times import DAY
from eventlens.jobs import traffic, visitors
from eventlens.plans import items, orders
from eventlens.sinks.tables import read_output
from eventlens.sources.tables import BEHAVIOR_EVENTS
from eventlens.streaming.job import Job
from tests.support import write_stream_file, collect_sorted, run_sql, write_tables

VIEWS_SQL = """(
    SELECT *, floor(ts / 3600)::BIGINT * 3600 AS hour, floor((ts + 28800) / 86400)::BIGINT * 86400 - 28800 AS day
    FROM behavior_events WHERE behavior = 'pv' AND ts IS NOT NULL)"""


@pytest.fixture(params=["awkward_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def visits(spark, users, day):
    """Build one page view per user, with all user IDs ending in the same six digits."""
    ids_df = spark.range(users.start, users.stop)
    return ids_df.selectExpr(
        "id * 1000000 AS user_id", "'pv' AS behavior", f"{day * DAY}L AS ts"
    )


def test_visitor_rollup_within_error_bounds(spark, data):
    exact_rows = run_sql(
        data,
        f"""SELECT if(hour IS NOT NULL, 'hour', if(day IS NOT NULL, 'day', 'all')), coalesce(hour, day, 0),
            count(DISTINCT user_id)
        FROM {VIEWS_SQL} WHERE user_id IS NOT NULL GROUP BY GROUPING SETS (hour, day, ()) ORDER BY 1, 2""",
    )

    estimates = collect_sorted(visitors.unique_visitors_rollup_approx(spark, data))

    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    assert all(
        is_close(estimate[2], exact[2])
        for estimate, exact in zip(estimates, exact_rows)
    )


def test_persisted_sketches_update_incrementally(spark, tmp_path):
    for users, day in [
        (range(0, 30_000), 0),
        (range(20_000, 50_000), 0),
        (range(40_000, 60_000), 1),
    ]:
        estimates_df = visitors.sketch_visitors(
            visits(spark, users, day), str(tmp_path)
        )

    actual = [row[2] for row in collect_sorted(estimates_df)]
    assert all(
        is_close(*pair)
        for pair in zip(actual, [60_000, 50_000, 20_000, 50_000, 20_000], strict=True)
    )


def test_streaming_visitor_estimates_within_error_bounds(spark, data):
    exact_rows = run_sql(
        data,
        f"""SELECT window_end, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(range(floor(ts / 300)::BIGINT * 300 + 3600, ts, -300)) AS window_end FROM {VIEWS_SQL})
        WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )

    estimates = collect_sorted(traffic.stream_unique_visitors_approx(spark, data))

    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    assert all(
        is_close(estimate[2], exact[2])
        for estimate, exact in zip(estimates, exact_rows)
    )


def test_streaming_visitor_estimates_resume_after_restart(spark, tmp_path):
    for users, expected in [((1, 2), (2, 2)), ((2, 3), (4, 3))]:
        write_stream_file(
            tmp_path / "in",
            [(user, user, 1, 1, "pv", 5000) for user in users],
            BEHAVIOR_EVENTS,
        )
        estimates_df = traffic.estimate_visitors(
            Job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        )
        assert [row[1:] for row in collect_sorted(estimates_df)] == [expected] * 12


def check_frequent_items(spark, data):
    exact_rows = run_sql(
        data,
        f"""SELECT day, item_id, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM {VIEWS_SQL} WHERE item_id IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(items.frequent_items_approx(spark, data))
    }
    assert estimates
    for day, item, views, day_views in exact_rows:
        if (day, item) in estimates:
            estimate, total = estimates.pop((day, item))
            assert (
                total == day_views
                and views >= 0.004 * total
                and abs(estimate - views) <= 0.001 * total
            )
        else:
            assert views < 0.005 * day_views
    assert not estimates


def test_frequent_items_within_error_bounds(spark, data):
    check_frequent_items(spark, data)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    boundary_item_ids = [
        -views for views in (790, 799, 1000, 1001) for _ in range(views)
    ]
    item_ids = boundary_item_ids + list(range(200_000 - len(boundary_item_ids)))
    random.Random(1).shuffle(item_ids)

    events = [(seq, 1, item, 1, "pv", 10) for seq, item in enumerate(item_ids)]
    check_frequent_items(spark, write_tables(tmp_path, behavior_events=events))


def test_new_visitors_within_error_bounds(spark, data):
    exact_rows = run_sql(
        data,
        f"""SELECT day, count(DISTINCT user_id), count(DISTINCT user_id) FILTER (day = first_day)
        FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM {VIEWS_SQL} WHERE user_id IS NOT NULL)
        GROUP BY 1 ORDER BY 1""",
    )

    estimates = collect_sorted(visitors.new_visitors_approx(spark, data))

    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    assert all(
        0 <= exact[2] - row[2] <= max(0.02 * exact[2], 2)
        for row, exact in zip(estimates, exact_rows)
    )


def test_seen_users_state_scales_with_cardinality(spark, tmp_path):
    user_counts = [100, 5_000, 100_000, 100_000]
    for day, num_users in enumerate(user_counts):
        daily_counts = collect_sorted(
            visitors.count_new_visitors(
                visits(spark, range(num_users), day), str(tmp_path)
            )
        )

    assert [row[1] for row in daily_counts] == user_counts
    assert all(
        0.995 * exact <= row[2] <= exact
        for row, exact in zip(daily_counts, [100, 4_900, 95_000, 0])
    )
    assert (
        collect_sorted(
            visitors.count_new_visitors(visits(spark, range(100_000), 2), str(tmp_path))
        )
        == daily_counts
    )
    assert read_output(spark, f"{tmp_path}/seen").count() * 64 < 3.5 * 100_000


def test_new_visitors_with_partial_day_late_data_and_millisecond_timestamp(
    spark, tmp_path
):
    future_day = 20_000_000
    batches = [
        [(range(0, 5), 9), (range(0, 10), 10), (range(500, 501), future_day)],
        [(range(5, 110), 10)],
    ]
    batches += [[(range(100, 130), 8)], [(range(0, 140), 11)]]

    for batch in batches:
        events_df = reduce(
            DataFrame.union, (visits(spark, users, day) for users, day in batch)
        )
        daily_counts = collect_sorted(
            visitors.count_new_visitors(events_df, str(tmp_path), utc_offset=0)
        )

    exact_rows = [
        (8, 30, 30),
        (9, 5, 5),
        (10, 110, 95),
        (11, 140, 10),
        (future_day, 1, 1),
    ]
    assert [(day // DAY, total) for day, total, _ in daily_counts] == [
        row[:2] for row in exact_rows
    ]
    assert all(
        0 <= exact[2] - row[2] <= 2 for row, exact in zip(daily_counts, exact_rows)
    )


def test_pay_delay_quantiles_within_rank_error_bounds(spark, data):
    exact_rows = run_sql(
        data,
        """SELECT floor((created + 28800) / 86400)::BIGINT * 86400 - 28800, list(paid - created ORDER BY paid - created)
        FROM (SELECT min(ts) FILTER (event_type = 'create') AS created, min(ts) FILTER (event_type = 'pay') AS paid
              FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id)
        WHERE paid >= created GROUP BY 1 ORDER BY 1""",
    )

    quantiles = collect_sorted(orders.pay_delay_quantiles_approx(spark, data))

    assert [row[:3] for row in quantiles] == [
        (day, pct, len(delays)) for day, delays in exact_rows for pct in (50, 90, 99)
    ]
    for day, pct, total, estimate in quantiles:
        ranks = [
            rank
            for rank, delay in enumerate(dict(exact_rows)[day], 1)
            if delay == estimate
        ]
        assert any(abs(rank - total * pct / 100) <= 0.005 * total + 1 for rank in ranks)
