"""Test model accuracy on held-out data and check for leakage from future events."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from eventlens.definitions import load_sql_definition
from eventlens.functions.times import DAY, HOUR
from eventlens.models import CUTOFF_TS
from eventlens.models.clicks import FIRST_SCORED_DAY, click_cap_early_warning
from eventlens.models.forecast import page_view_forecast
from eventlens.models.logins import login_anomaly_scores
from eventlens.models.recommendations import item_recommendations
from eventlens.models.shoppers import purchase_propensity, visitor_segments
from tests.support import connect_duckdb, collect_sorted, run_sql, write_tables


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def behavior(events):
    """Table rows from ``user_id, item_id, category_id, behavior, ts``."""
    return [(seq, *event) for seq, event in enumerate(events)]


def assert_same_scores(left, right):
    left, right = collect_sorted(left), collect_sorted(right)
    assert left and [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], abs=1e-9
    )


def test_early_warning_predicts_users_reaching_click_cap(spark, large_data):
    expected = run_sql(
        large_data,
        f"""SELECT user_id, ad_id, day_start, min(ts) FILTER (click_no = 10), count(*) >= 100
        FROM ({load_sql_definition("numbered_clicks")}) WHERE day_start >= {FIRST_SCORED_DAY}
        GROUP BY 1, 2, 3 HAVING count(*) >= 10 ORDER BY 1, 2, 3""",
    )

    predictions = collect_sorted(click_cap_early_warning(spark, large_data))

    assert [row[:4] for row in predictions] == [row[:4] for row in expected]
    assert (
        area_under_roc([row[4] for row in predictions], [row[4] for row in expected])
        >= 0.8
    )


def test_early_warning_ignores_clicks_after_the_tenth(spark, sample_data, tmp_path):
    observed_clicks = run_sql(
        sample_data,
        f"""SELECT * EXCLUDE (day_start, click_no) FROM ({load_sql_definition("numbered_clicks")})
        WHERE day_start < {FIRST_SCORED_DAY} OR click_no <= 10""",
    )
    truncated_data = write_tables(tmp_path, ad_click_events=observed_clicks)

    assert_same_scores(
        click_cap_early_warning(spark, sample_data),
        click_cap_early_warning(spark, truncated_data),
    )


def test_scores_are_constant_without_training_examples(spark, awkward_data):
    assert {
        row.score for row in click_cap_early_warning(spark, awkward_data).collect()
    } == {0.5}
    assert (
        len({row.score for row in purchase_propensity(spark, awkward_data).collect()})
        == 1
    )


def test_propensity_predicts_next_day_buyers(spark, large_data):
    expected = run_sql(
        large_data,
        f"""SELECT user_id, count(*) FILTER (ts < {CUTOFF_TS}) AS history,
            count(*) FILTER (behavior = 'buy' AND ts >= {CUTOFF_TS} AND ts < {CUTOFF_TS + DAY}) > 0
        FROM behavior_events WHERE user_id IS NOT NULL GROUP BY 1 HAVING history > 0 ORDER BY 1""",
    )

    predictions = collect_sorted(purchase_propensity(spark, large_data))

    assert [row[:2] for row in predictions] == [row[:2] for row in expected]
    assert all(0 <= row[2] <= 1 for row in predictions)
    assert (
        area_under_roc([row[2] for row in predictions], [row[2] for row in expected])
        >= 0.73
    )


@pytest.mark.parametrize(
    "model", [purchase_propensity, item_recommendations, page_view_forecast]
)
def test_models_ignore_events_after_cutoff(spark, sample_data, tmp_path, model):
    history = write_tables(
        tmp_path,
        behavior_events=run_sql(
            sample_data, f"FROM behavior_events WHERE ts < {CUTOFF_TS}"
        ),
    )

    assert_same_scores(
        model(spark, sample_data).drop("actual"), model(spark, history).drop("actual")
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_data):
    with connect_duckdb(sample_data) as db:
        db.register("personal", item_recommendations(spark, sample_data).toArrow())
        db.execute(
            f"""
            CREATE TABLE pairs AS SELECT user_id, item_id, min(ts) < {CUTOFF_TS} AS is_old FROM behavior_events
                WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2;
            CREATE TABLE seen AS FROM pairs WHERE is_old;
            CREATE TABLE hot_list AS
                FROM (SELECT DISTINCT user_id FROM seen) CROSS JOIN (SELECT item_id, count(*) AS n FROM seen GROUP BY 1)
                ANTI JOIN seen USING (user_id, item_id)
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) <= 5"""
        )

        def count_users(source):
            return db.sql(f"SELECT count(DISTINCT user_id) FROM {source}").fetchall()[
                0
            ][0]

        hits_sql = "{} JOIN pairs USING (user_id, item_id)"
        has_full_ranking = (
            "list(rank ORDER BY rank) = [1, 2, 3, 4, 5] AND count(DISTINCT item_id) = 5"
        )
        assert count_users(hits_sql.format("personal")) > 1.5 * count_users(
            hits_sql.format("hot_list")
        )
        assert count_users(
            f"(SELECT user_id FROM personal GROUP BY 1 HAVING {has_full_ranking})"
        ) == count_users("seen")
        assert count_users("personal JOIN seen USING (user_id, item_id)") == 0


def test_recommends_remaining_items_when_few_are_unseen(spark, sliced, tmp_path):
    views = (
        [(1, item) for item in range(200)]
        + [(2, item) for item in range(200) if item not in (7, 150)]
        + [(3, 0)]
    )
    events = behavior(
        (user, item, None if item % 3 == 0 else item % 3, "pv", 10)
        for user, item in views
    )

    recommendations = collect_sorted(
        item_recommendations(spark, write_tables(tmp_path, behavior_events=events))
    )

    assert {item for user, _, item in recommendations if user <= 2} == {7, 150}
    assert [row[:2] for row in recommendations if row[0] <= 2] == [(2, 1), (2, 2)]
    assert [item for user, _, item in recommendations if user == 3] == [3, 6, 9, 12, 15]


def test_segments_form_compact_converged_clusters(spark, large_data):
    counts_sql = ", ".join(
        f"count(*) FILTER (behavior = '{event_type}')"
        for event_type in ("pv", "cart", "fav", "buy")
    )
    expected = run_sql(
        large_data,
        f"SELECT user_id, {counts_sql} FROM behavior_events WHERE user_id IS NOT NULL GROUP BY 1",
    )

    users = collect_sorted(visitor_segments(spark, large_data))

    assert [user[:5] for user in users] == sorted(expected)
    features = np.log1p([user[1:5] for user in users])
    segments = np.array([user[5] for user in users])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroids = (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroids == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segments_with_fewer_distinct_feature_vectors_than_clusters(spark, tmp_path):
    events = behavior([(1, 1, 1, "pv", None), (2, 1, 1, "pv", 5), (3, 1, 1, None, 5)])

    first, second, third = collect_sorted(
        visitor_segments(spark, write_tables(tmp_path, behavior_events=events))
    )

    assert first[5] == second[5] != third[5]
    assert third[:5] == (3, 0, 0, 0, 0)


def test_forecast_error_within_tolerance(spark, large_data):
    actuals_sql = f"FROM ({load_sql_definition('page_views')}) WHERE window_end > {CUTOFF_TS} ORDER BY 1 LIMIT 24"

    forecasts = collect_sorted(page_view_forecast(spark, large_data))

    assert [row[:2] for row in forecasts] == run_sql(large_data, actuals_sql)
    assert sum(
        abs(actual - forecast) for _, actual, forecast in forecasts
    ) <= 0.15 * sum(row[1] for row in forecasts)


@pytest.mark.parametrize(("hours_of_history", "forecast"), [(0, 0), (5, 10), (60, 10)])
def test_forecast_with_short_history_and_outlier_timestamps(
    spark, tmp_path, hours_of_history, forecast
):
    timestamps = [
        CUTOFF_TS - 1 - hour * HOUR for hour in range(hours_of_history)
    ] * 10 + [946684800]
    timestamps += [CUTOFF_TS - 20 * DAY] if hours_of_history else []
    data = write_tables(
        tmp_path, behavior_events=behavior((1, 1, 1, "pv", ts) for ts in timestamps)
    )

    assert [
        row[2] for row in collect_sorted(page_view_forecast(spark, data))
    ] == pytest.approx([forecast] * 24)


@pytest.mark.parametrize(
    ("silent_days", "burst_days_ago"), [(29, None), (0, 20), (0, 1)]
)
def test_forecast_is_robust_to_data_gaps_and_traffic_spikes(
    spark, tmp_path, silent_days, burst_days_ago
):
    timestamps = [
        CUTOFF_TS - silent_days * DAY - 1 - hour * HOUR for hour in range(7 * 24)
    ] * 10
    timestamps += [CUTOFF_TS - burst_days_ago * DAY] * 5000 if burst_days_ago else []
    data = write_tables(
        tmp_path, behavior_events=behavior((1, 1, 1, "pv", ts) for ts in timestamps)
    )

    assert [row[2] for row in collect_sorted(page_view_forecast(spark, data))] == [
        10
    ] * 24


def test_login_scores_match_reference(spark, sliced, awkward_rows, awkward_data):
    expected, histories = {}, defaultdict(list)
    valid_rows = [
        row
        for row in awkward_rows["login_events"]
        if row[1] is not None and row[4] is not None
    ]
    for seq, user, ip, event_type, ts in sorted(
        valid_rows, key=lambda row: (row[4], row[0])
    ):
        history, time_bucket = histories[user], ts % DAY // (4 * HOUR)
        successes = [event for event in history if event[0] == "success"]
        event_types = [event[0] for event in history]
        baseline_end = (
            len(event_types) - event_types[::-1].index("success") if successes else 0
        )
        baseline_failures = event_types[:baseline_end].count("fail")
        streak = [*event_types[baseline_end:], event_type].count("fail")
        ip_prob = (
            sum(ip is not None and event[1] == ip for event in successes) + 0.5
        ) / (len(successes) + 1)
        time_prob = (sum(event[2] == time_bucket for event in successes) + 1) / (
            len(successes) + 6
        )
        failure_prob = (baseline_failures + 1) / (
            baseline_failures + len(successes) + 3
        )
        expected[seq] = -np.log2(ip_prob * time_prob * failure_prob**streak)
        history.append((event_type, ip, time_bucket))

    assert dict(
        collect_sorted(login_anomaly_scores(spark, awkward_data).select("seq", "score"))
    ) == pytest.approx(expected)


def test_slow_brute_force_attack_scores_above_normal_logins(spark, sliced, tmp_path):
    # Synthetic history: a month of morning logins with occasional failures, then hourly password guesses at night.
    normal = [("192.0.2.1", "success", day * DAY + 9 * HOUR) for day in range(30)]
    normal += [
        ("192.0.2.1", "fail", day * DAY + 9 * HOUR - 10) for day in range(3, 30, 6)
    ]
    attack = [("198.51.100.9", "fail", 30 * DAY + hour * HOUR) for hour in range(3)]
    attack += [("198.51.100.9", "success", 30 * DAY + 3 * HOUR)]
    events = [(seq, 1, *event) for seq, event in enumerate(normal + attack)] + [
        (99, 2, None, None, 5)
    ]

    def score_logins(name, logins):
        data = write_tables(tmp_path / name, login_events=logins)
        return dict(
            collect_sorted(login_anomaly_scores(spark, data).select("seq", "score"))
        )

    scores = score_logins("all", events)
    baseline_scores = score_logins("before", events[: len(normal)])

    assert baseline_scores.items() <= scores.items()
    assert min(scores[len(normal) + attempt] for attempt in range(len(attack))) > max(
        *baseline_scores.values(), scores[99]
    )
