"""Boundary conditions of each business rule, with hand-calculated expected results."""

from eventlens.plans import ads, items, logins, orders, payments, traffic
from tests.awkward import MIDNIGHT
from tests.support import collect_sorted, write_tables


def with_sequence_numbers(events):
    return [(seq, *event) for seq, event in enumerate(events, 1)]


def test_login_detectors_differ_on_edge_cases(spark, tmp_path):
    histories = {
        1: [("fail", 0), ("fail", 1), ("fail", 2)],
        2: [("fail", 0), ("fail", 2)],
        3: [("fail", 0), ("fail", 1), ("success", 2)],
        4: [("fail", 0), (None, 0), ("fail", 1)],
        5: [("fail", 0), ("fail", 2), ("success", 1)],
        6: [("fail", second) for second in range(8)],
        7: [("fail", 0), ("fail", 4), ("fail", 9)],
    }
    events = [
        (user, None, event_type, MIDNIGHT + offset)
        for user, history in histories.items()
        for event_type, offset in history
    ]
    data = write_tables(tmp_path, login_events=with_sequence_numbers(events))

    assert collect_sorted(logins.login_detector_comparison(spark, data)) == [
        (1, 1, 2, 2, 2),
        (2, 1, 1, 0, 1),
        (3, 0, 1, 1, 1),
        (5, 0, 1, 0, 0),
        (6, 3, 7, 7, 7),
        (7, 0, 0, 0, 1),
    ]
    assert [
        row[0]
        for row in collect_sorted(
            logins.login_fail_consecutive(spark, data, failures=7, within=7)
        )
    ] == [6, 6]
    assert (6, MIDNIGHT, MIDNIGHT + 6, 7) in collect_sorted(
        logins.login_fail_bursts(spark, data, interval=6)
    )


def test_payment_at_exact_deadline(spark, tmp_path):
    delays = [0, 899, 900, 901]
    events = [
        (delay, event_type, None, ts)
        for delay in delays
        for event_type, ts in [("create", 0), ("pay", delay)]
    ]
    data = write_tables(tmp_path, order_events=with_sequence_numbers(events))

    assert collect_sorted(
        orders.order_timeouts(spark, data).select("order_id", "deadline")
    ) == [(900, 900), (901, 900)]
    assert collect_sorted(
        orders.order_status(spark, data).select("order_id", "outcome")
    ) == [
        (0, "paid"),
        (899, "paid"),
        (900, "paid"),
        (901, "no_pay"),
        (901, "pay_without_open_order"),
    ]


def test_receipt_matching_handles_interval_bounds_and_duplicates(spark, tmp_path):
    gaps = [-4, -3, 5, 6]
    pay_events = (
        [(1, "pay", str(gap), 100) for gap in gaps]
        + [(2, "pay", "twice", 100)] * 2
        + [(3, "pay", None, 100)]
    )
    receipts = (
        [(str(gap), "card", 100 + gap) for gap in gaps]
        + [("twice", "card", 100)] * 2
        + [(None, "card", 100)]
    )
    data = write_tables(
        tmp_path,
        order_events=with_sequence_numbers(pay_events),
        receipt_events=with_sequence_numbers(receipts),
    )

    for parts in (1, 4):
        pairs = collect_sorted(
            payments.pay_receipt_interval_join(spark, data, parts=parts)
        )
        assert [pair[0] for pair in pairs] == ["-3", "5"] + ["twice"] * 4
    assert collect_sorted(
        payments.reconcile_matched(spark, data).select("pay_seq", "receipt_seq")
    ) == [(2, 2), (3, 3), (6, 5)]
    unmatched_df = payments.pay_without_receipt(spark, data).select(
        "tx_id", "nearest_gap"
    )
    assert collect_sorted(unmatched_df) == [
        (None, None),
        ("-4", -4),
        ("6", 6),
        ("twice", 0),
    ]


def test_click_cap_threshold_and_local_midnight_reset(spark, tmp_path):
    clicks = [
        (count, 7, "north", None, MIDNIGHT)
        for count in (99, 100, 101)
        for _ in range(count)
    ]
    clicks += [(1, 7, "north", None, MIDNIGHT + offset) for offset in range(-60, 60)]
    data = write_tables(tmp_path, ad_click_events=with_sequence_numbers(clicks))

    def get_dropped_counts(**kwargs):
        return collect_sorted(
            ads.click_blacklist_warnings(spark, data, **kwargs).select(
                "user_id", "dropped"
            )
        )

    assert get_dropped_counts() == [(100, 1), (101, 2)]
    assert get_dropped_counts(utc_offset=0) == [(1, 21), (100, 1), (101, 2)]
    assert get_dropped_counts(cap=1) == [
        (1, 59),
        (1, 59),
        (99, 98),
        (100, 99),
        (101, 100),
    ]


def test_bitmap_collisions_for_ids_with_same_suffix(spark, tmp_path):
    views = [(user, 501, 1, "pv", 10) for user in (1123456, 2123456, 7, -7)]
    data = write_tables(tmp_path, behavior_events=with_sequence_numbers(views))

    assert collect_sorted(traffic.unique_visitors_bitmap(spark, data)) == [(3600, 3)]
    assert collect_sorted(
        traffic.unique_visitors_bitmap(spark, data, hashing="uniform")
    ) == [(3600, 4)]


def test_topn_report_text_format(spark, tmp_path):
    data = write_tables(
        tmp_path,
        behavior_events=with_sequence_numbers(
            (1, item, 1, "pv", 10) for item in (9, 501, 501, -3)
        ),
    )

    assert collect_sorted(items.topn_report(spark, data, top=2))[0] == (
        300,
        "----------------1970-01-01 00:05:00.0----------------\nTop1 ItemId:501 Count:2\nTop2 ItemId:-3 Count:1\n",
    )
