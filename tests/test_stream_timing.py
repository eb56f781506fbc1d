"""Tests for the timing and routing of streaming job output. All input lines are synthetic."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from eventlens.functions.times import Windows
from eventlens.jobs import (
    ads,
    ingest,
    items,
    logins,
    marketing,
    orders,
    payments,
    traffic,
    urls,
)
from eventlens.sinks.tables import read_output
from eventlens.sources.tables import LOG_LINES, MARKET_EVENTS
from eventlens.streaming.job import Job, Mode
from eventlens.streaming.marks import write_heartbeat
from tests.support import write_stream_file, collect_sorted


class JobHarness:
    """Writes input lines in small batches and runs the job once per batch."""

    def __init__(self, spark, base_dir, function, feed, **parameters):
        self.spark = spark
        self.folder = base_dir
        self.function = function
        self.feed = feed
        self.parameters = parameters
        self.seqs = count(1)

    def run(self, *lines, feed=None, mode=Mode.CATCH_UP):
        write_stream_file(
            self.folder / "in",
            [(next(self.seqs), feed or self.feed, line) for line in lines],
        )
        job = Job(
            self.spark, str(self.folder / "in"), str(self.folder / "out"), mode=mode
        )
        return collect_sorted(self.function(job, **self.parameters))

    def mark(self, ts):
        write_heartbeat(self.spark, f"{self.folder}/out/_checkpoint", ts)

    def output(self, name):
        return collect_sorted(read_output(self.spark, f"{self.folder}/out/{name}"))

    def state(self, name):
        return self.output(f"_checkpoint/tables/{name}")


def test_ranking_is_emitted_once_on_window_close(spark, tmp_path):
    harness = JobHarness(
        spark,
        tmp_path,
        items.rank_items,
        "behavior",
        windows=Windows(60, 60),
        top=1,
        wait=10,
    )

    assert harness.run("1,5,1,pv,10") == []
    assert harness.run("1,6,1,pv,69") == []
    assert harness.run("1,4,1,pv,59", "1,6,1,pv,71") == [(60, 1, 4, 1)]
    harness.mark(200)
    assert harness.run("1,5,1,pv,11") == [(60, 1, 4, 1), (120, 1, 6, 2)]
    assert [report.splitlines()[1] for _, report in harness.output("leaderboards")] == [
        "Top1 ItemId:4 Count:1",
        "Top1 ItemId:6 Count:2",
    ]


def test_hourly_count_is_emitted_once_after_watermark_or_heartbeat(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, traffic.count_page_views, "behavior", wait=10)

    assert harness.run("1,5,1,pv,10", "1,5,1,pv,3609") == []
    assert harness.run("1,5,1,pv,3599", "1,5,1,pv,3611") == [(3600, 2)]
    harness.mark(8000)
    assert harness.run("1,5,1,pv,11") == [(3600, 2), (7200, 2)]


def test_changelog_retractions_match_previous_inserts(spark, tmp_path):
    harness = JobHarness(
        spark,
        tmp_path,
        items.rank_items_in_sql,
        "behavior",
        windows=Windows(60, 60),
        top=1,
    )

    assert harness.run("1,5,1,pv,10", "1,6,1,pv,10") == [(60, 1, 5, 1)]
    assert harness.run("1,6,1,pv,11") == [(60, 1, 6, 2)]

    assert harness.output("changelog") == [
        (60, 1, 5, 1, False),
        (60, 1, 5, 1, True),
        (60, 1, 6, 2, True),
    ]
    assert (
        spark.table("item_events").isStreaming
        and spark.table("item_counts").isStreaming
    )
    assert spark.sql("SELECT item_id FROM item_ranking").first().item_id == 6


def test_ranking_is_queryable_while_job_runs(spark, tmp_path):
    session = spark.newSession()
    deadline = time.time() + 120
    write_stream_file(tmp_path / "in", [(1, "behavior", "1,5,1,pv,10")])
    job = Job(
        session,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        mode=Mode.LIVE,
        trigger_seconds=1,
    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(items.rank_items_in_sql, job, windows=Windows(60, 60))
        try:
            while not (
                session.catalog.tableExists("item_ranking")
                and session.table("item_ranking").count()
            ):
                assert time.time() < deadline and not future.done()
                time.sleep(0.5)
            assert collect_sorted(session.sql("SELECT * FROM item_ranking")) == [
                (60, 1, 5, 1)
            ]
        finally:
            job.stop()


def test_late_request_updates_ranking_within_allowed_lateness(spark, tmp_path):
    def make_line(url, second):
        return f"192.0.2.1 - - 01/01/1970:00:{second // 60:02}:{second % 60:02} +0000 GET {url}"

    harness = JobHarness(
        spark, tmp_path, urls.rank_urls, "access", windows=Windows(600, 600), top=1
    )

    assert (
        harness.run(make_line("/a", 5), make_line("/b", 5), make_line("/c", 601)) == []
    )
    assert harness.run(make_line("/c", 602)) == [(600, 1, "/a", 1)]
    revised = harness.run(
        make_line("/c", 661),
        make_line("/b", 5),
        make_line("/c", 662),
        make_line("/a", 5),
        make_line("/a", 5),
    )

    assert revised == [(600, 1, "/b", 2)]
    assert harness.output("counts") == [(600, "/a", 1), (600, "/b", 2)]
    assert [
        report.splitlines()[1:] for _, report in harness.output("leaderboards")
    ] == [["Top1 URL:/b Count:2"]]
    assert {span[0] for span in harness.state("open_spans")} == {"/c"}


def test_late_click_counts_only_in_open_windows(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, ads.count_clicks, "ad_click", windows=Windows(20, 10)
    )

    assert harness.run("1,1,a,,15", "1,1,b,,20") == [(20, "a", 1)]
    counts = harness.run("1,1,a,,15", "1,1,a,,9", mode=Mode.FINISH)

    assert counts == [(20, "a", 1), (30, "a", 2), (30, "b", 1), (40, "b", 1)]
    assert harness.output("late") == [(4, 1, 1, "a", None, 9)]


def test_blacklist_warns_once_per_day_at_cap_in_event_time_order(spark, tmp_path):
    harness = JobHarness(
        spark,
        tmp_path,
        ads.count_clicks_within_cap,
        "ad_click",
        cap=3,
        utc_offset=0,
        wait=5,
    )

    harness.run(*(f"1,7,a,,{ts}" for ts in (10, 20)))
    harness.run(*(f"1,7,a,,{ts}" for ts in (18, 30, 86400)))
    harness.run(*(f"1,7,a,,{ts}" for ts in (86401, 86402)), mode=Mode.FINISH)

    assert [warning[:3] for warning in harness.output("warnings")] == [
        (1, 7, 20),
        (1, 7, 86402),
    ]


def test_late_click_within_cap_counts_in_open_windows(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, ads.count_clicks_within_cap, "ad_click", cap=3, utc_offset=0
    )

    harness.run("1,7,first,,86402")
    harness.run("1,7,late,,86401", "2,7,next day,,172801")
    counts = harness.run(
        "1,7,over,,172799", "1,7,over,,172798", "3,7,closed,,5", mode=Mode.FINISH
    )

    assert Counter(province for _, province, _ in counts) == {
        "first": 720,
        "late": 720,
        "next day": 720,
    }
    assert [warning[:3] for warning in harness.output("warnings")] == [(1, 7, 172798)]
    assert [click[3] for click in harness.output("late")] == ["closed"]


def test_burst_is_emitted_on_timer_and_not_reopened(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, logins.alert_on_bursts, "login", wait=0)

    assert harness.run(*(f"1,,fail,{ts}" for ts in (10, 11, 12))) == []
    assert harness.run("1,,fail,12", "1,,fail,13") == [(1, 10, 12, 4)]
    harness.mark(100)
    assert harness.run("1,,fail,15", "1,,success,11") == [
        (1, 10, 12, 4),
        (1, 13, 15, 2),
    ]

    assert harness.state("open_events") == []
    assert harness.output("late") == [(7, 1, None, "success", 11)]
    assert harness.output("alerts")[0][-1] == (
        "User 1 failed to log in 4 times between 1970-01-01 00:00:10 and 1970-01-01 00:00:12 UTC"
    )


def test_arrival_order_pair_alerts_immediately_regardless_of_lateness(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, logins.alert_on_arriving_pairs, "login")

    assert harness.run("1,,fail,12", "2,,success,5000") == []
    assert harness.run("1,,fail,10") == [(1, 1, 3, 12, 10)]


def test_heartbeat_triggers_order_timeout_on_idle_feed(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, orders.watch_order_timeouts, "order")

    harness.run("1,create,,100", "2,create,,100", "2,pay,a,101", "3,create,,102")
    assert harness.output("paid") == [
        (
            2,
            2,
            "paid",
            100,
            101,
            "Order 2, created at 1970-01-01 00:01:40, was paid at 1970-01-01 00:01:41 UTC",
        )
    ]
    assert harness.output("timeout") == []

    harness.mark(1000)
    harness.run()
    assert harness.output("timeout") == [
        (
            1,
            1,
            "timeout",
            100,
            None,
            "Order 1, created at 1970-01-01 00:01:40 UTC, timed out",
        )
    ]


def test_interval_join_flushes_state_at_end_of_input(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, payments.join_receipts, "order")

    def count_buffered_payments():
        reader = spark.read.format("statestore").option("joinSide", "left")
        return reader.load(f"{tmp_path}/out/_checkpoint/queries/main").count()

    assert harness.run("1,pay,a,10", "2,pay,b,10", "3,pay,,10") == []
    assert count_buffered_payments() == 2
    assert harness.run("a,card,12", ",card,10", feed="receipt", mode=Mode.FINISH) == [
        ("a", 1, 1, 10, 4, "card", 12)
    ]
    assert count_buffered_payments() == 0


def test_reconciliation_waits_for_slower_feed(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, payments.reconcile_receipts, "order")

    assert harness.run("1,pay,a,10", "2,pay,b,10", "3,pay,c,500") == []
    harness.run("a,card,12", "x,card,20", "c,card,400", feed="receipt")

    transactions = {
        name: [row[1] for row in harness.output(name)]
        for name in payments.RECONCILIATION_MESSAGES
    }
    assert transactions == {
        "matched": ["a"],
        "pay_without_receipt": ["b"],
        "receipt_without_pay": ["x"],
    }


@pytest.mark.parametrize(("wait", "visitors"), [(None, 2), (0, 1)])
def test_bitmap_counts_update_while_window_is_open(spark, tmp_path, wait, visitors):
    harness = JobHarness(
        spark, tmp_path, traffic.count_visitors_in_bitmaps, "behavior", wait=wait
    )

    assert harness.run("1,5,1,pv,10", "1,5,1,pv,9000") == [(3600, 1), (10800, 1)]
    assert harness.run("1,5,1,pv,9001", "2,5,1,pv,9001") == [(3600, 1), (10800, 2)]
    assert harness.run("3,5,1,pv,10") == [(3600, visitors), (10800, 2)]


def test_text_files_are_read_once_and_in_order(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "out")
    (landing / "login").mkdir(parents=True)
    (landing / "order").mkdir()
    (landing / "login" / "a b.log").write_bytes(b'header\n "x" \r\n\nno line end')
    (landing / "order" / "b.log").write_text(
        "".join(f"{number}\n" for number in range(3000))
    )
    (landing / "order" / "_incomplete").write_text("hidden\n")

    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        ingest.collect_lines(Job(spark, str(landing), output))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (landing / "login" / "empty.log").touch()
    ingest.collect_lines(Job(spark, str(landing), output))
    (landing / "login" / "0.log").write_text(
        "\N{BYTE ORDER MARK}süd\n\N{BYTE ORDER MARK}\n", encoding="utf-8"
    )
    os.utime(landing / "login" / "0.log", (1, 1))
    lines_df = ingest.collect_lines(Job(spark, str(landing), output))

    expected = [("login", line) for line in ("header", ' "x" ', "", "no line end")]
    expected += [("order", str(number)) for number in range(3000)]
    expected += [("login", "süd"), ("login", "\N{BYTE ORDER MARK}")]
    assert collect_sorted(lines_df) == [
        (seq, *line) for seq, line in enumerate(expected, 1)
    ]


def test_job_accepts_streaming_dataframe_as_source(spark, tmp_path):
    write_stream_file(tmp_path / "in", [(1, "behavior", "1,5,1,pv,10")])
    stream_df = spark.readStream.schema(LOG_LINES.schema).parquet(str(tmp_path / "in"))

    assert collect_sorted(
        traffic.count_page_views(
            Job(spark, stream_df, str(tmp_path / "out"), mode=Mode.FINISH)
        )
    ) == [(3600, 1)]


def test_existing_output_rejects_new_checkpoint(spark, tmp_path):
    JobHarness(spark, tmp_path, logins.alert_on_arriving_pairs, "login").run(
        "1,,fail,12"
    )
    job = Job(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        checkpoint=str(tmp_path / "elsewhere"),
    )

    with pytest.raises(ValueError, match="knows nothing of"):
        logins.alert_on_arriving_pairs(job)


def test_live_job_closes_processing_time_windows_without_new_input(spark, tmp_path):
    write_stream_file(
        tmp_path / "in", [(1, "CLICK", "store", None, 0)] * 3, MARKET_EVENTS
    )
    job = Job(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        mode=Mode.LIVE,
        trigger_seconds=1,
    )
    counts_dir = tmp_path / "out" / "counts"
    start_time = time.time()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            marketing.count_channels_by_wall_clock, job, windows=Windows(2, 1)
        )
        try:
            while not (
                any(counts_dir.glob("batch=*"))
                and read_output(spark, str(counts_dir)).count() == 2
            ):
                assert time.time() < start_time + 120 and not future.done()
                time.sleep(0.5)
            assert (
                spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled", None)
                is None
            )
        finally:
            job.stop()

    rows = collect_sorted(future.result())
    assert [row[1:] for row in rows] == [("store", "CLICK", 3)] * 2
    assert all(start_time < row[0] <= time.time() for row in rows)
    assert spark.streams.active == []


def test_each_event_counts_in_720_processing_time_windows(spark, awkward_data):
    window_totals_df = (
        marketing.processing_time_count(spark, awkward_data)
        .groupBy("channel", "behavior")
        .sum("cnt")
    )
    event_counts_df = (
        MARKET_EVENTS.read(spark, awkward_data).groupBy("channel", "behavior").count()
    )

    assert collect_sorted(window_totals_df) == [
        (*key, 720 * total) for *key, total in collect_sorted(event_counts_df)
    ]
