"""Streaming job output must be unaffected by micro-batch boundaries, restarts and crashes."""

from collections.abc import Callable
from dataclasses import dataclass, field
from inspect import signature
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.definitions import load_sql_definition
from eventlens.files import Folder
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
from eventlens.sinks.tables import UpsertTable
from eventlens.sources import tables
from eventlens.streaming.job import Job, Mode
from tests.support import assert_matches_sql, write_stream_file, run_sql, write_tables

# Maximum event delay in the edge-case tables. Typed records need a larger bound because their clocks were reset.
LINE_DISORDER = 4000
RECORD_DISORDER = 2_000_000_000


@dataclass(frozen=True)
class Case:
    function: Callable
    definition: str
    feeds: tuple[str, ...] = ()
    table: tables.Table = tables.LOG_LINES
    parameters: dict = field(default_factory=dict)


CASES = [
    Case(
        ingest.load_stream,
        "ingest_access_log",
        ("access",),
        parameters={"feed": "access"},
    ),
    Case(items.rank_items, "hot_items_job", ("behavior",)),
    Case(items.rank_items_in_sql, "hot_items_job", ("behavior",)),
    Case(urls.rank_urls, "hot_urls_job", ("access",)),
    Case(urls.track_revisions, "late_update_counts", table=tables.WEB_REQUESTS),
    Case(traffic.count_events, "stream_tumbling_count", table=tables.BEHAVIOR_EVENTS),
    Case(traffic.count_page_views, "page_views_job", ("behavior",)),
    Case(
        traffic.count_page_views_salted,
        "page_views_job",
        ("behavior",),
        parameters={"parts": 3},
    ),
    Case(traffic.count_visitors, "unique_visitors_job", ("behavior",)),
    Case(
        traffic.count_visitors_in_bitmaps, "unique_visitors_bitmap_job", ("behavior",)
    ),
    Case(traffic.cut_sessions, "stream_user_sessions", table=tables.BEHAVIOR_EVENTS),
    Case(
        marketing.count_channels,
        "channel_counts_job",
        (),
        tables.MARKET_EVENTS,
        {"wait": 0},
    ),
    Case(
        marketing.count_distinct_channel_events,
        "stream_dedup_channel_counts",
        table=tables.MARKET_EVENTS,
    ),
    Case(ads.count_clicks, "ad_clicks_by_province_job", ("ad_click",)),
    Case(ads.count_clicks_within_cap, "ad_click_blacklist_job", ("ad_click",)),
    Case(ads.keep_blacklist, "stream_blacklist_table", table=tables.AD_CLICK_EVENTS),
    Case(logins.alert_on_bursts, "login_fail_bursts_job", ("login",)),
    Case(logins.alert_on_arriving_pairs, "login_fail_pairs_job", ("login",)),
    Case(logins.alert_on_next_failure, "login_fail_next_job", ("login",)),
    Case(
        logins.alert_on_consecutive_failures, "login_fail_consecutive_job", ("login",)
    ),
    Case(orders.watch_order_timeouts, "order_timeout_job", ("order",)),
    Case(orders.watch_order_status, "order_status_job", ("order",)),
    Case(orders.watch_carts, "stream_cart_abandonment", table=tables.BEHAVIOR_EVENTS),
    Case(
        orders.keep_order_states, "stream_order_state_table", table=tables.ORDER_EVENTS
    ),
    Case(
        payments.join_receipts,
        "pay_receipt_interval_join_job",
        ("order", "receipt"),
        parameters={"parts": 3},
    ),
    Case(
        payments.reconcile_receipts, "pay_receipt_reconcile_job", ("order", "receipt")
    ),
]

# Jobs that evict state at the watermark in every micro-batch.
STATEFUL_JOBS = {
    items.rank_items,
    items.rank_items_in_sql,
    ads.count_clicks,
    ads.count_clicks_within_cap,
    logins.alert_on_bursts,
    logins.alert_on_next_failure,
    logins.alert_on_consecutive_failures,
    orders.watch_order_timeouts,
    orders.watch_order_status,
    payments.join_receipts,
    payments.reconcile_receipts,
}

# Jobs that store state in periodically compacted tables.
COMPACTED_STATE_JOBS = {
    ads.count_clicks_within_cap,
    ads.keep_blacklist,
    logins.alert_on_arriving_pairs,
    traffic.count_visitors_in_bitmaps,
}


def input_rows(case: Case, rows_by_table) -> list[tuple]:
    return [
        row
        for row in rows_by_table[case.table.name]
        if not case.feeds or row[1] in case.feeds
    ]


def get_case_paths(tmp_path: Path, case: Case) -> tuple[Path, str]:
    case_dir = tmp_path / case.function.__name__
    return case_dir / "in", str(case_dir / "out")


def split(rows: list[tuple], num_chunks: int) -> list[list[tuple]]:
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def lossless_parameters(case: Case) -> dict:
    """Return the case's parameters, with a watermark delay long enough that no input is dropped as late."""
    job_params = signature(case.function).parameters
    defaults = {"wait": LINE_DISORDER if case.feeds else RECORD_DISORDER}
    return (
        defaults if "wait" in job_params and "lateness" not in job_params else {}
    ) | case.parameters


@pytest.fixture
def frequent_compaction(monkeypatch) -> None:
    monkeypatch.setitem(UpsertTable.__init__.__kwdefaults__, "compact_every", 2)


@pytest.fixture
def doomed(monkeypatch) -> set[str]:
    """Return a set of output paths. Adding one makes its job fail once, after publishing but before Spark commits."""
    failing_outputs = set()
    original_publish = Folder.publish

    def publish_and_crash(directory: Folder, staged: str, name: str) -> None:
        original_publish(directory, staged, name)
        for output in failing_outputs.copy():
            if directory.path.startswith(output) and not directory.path.endswith(
                "quarantine"
            ):
                failing_outputs.remove(output)
                raise OSError("the machine is gone")

    monkeypatch.setattr(Folder, "publish", publish_and_crash)
    return failing_outputs


def test_known_addresses_persist_across_crash_and_compaction(
    spark, awkward_rows, tmp_path, frequent_compaction, doomed
):
    history = [
        (1, 1, "192.0.2.1", "success", None),
        (2, 2, "192.0.2.9", "success", 5),
        (3, 3, "192.0.2.9", "fail", 5),
    ]
    data_dir = write_tables(
        tmp_path / "tables", login_events=history, log_lines=awkward_rows["log_lines"]
    )
    lines_sql = f"SELECT seq, feed, line FROM ({load_sql_definition('login_lines')}) ORDER BY ts + hash(seq) % 6, seq"
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    first_batch, *remaining_batches = split(run_sql(data_dir, lines_sql), 5)

    def run_job(mode: Mode):
        job = Job(spark, str(source), output, mode=mode, files_per_batch=1)
        return logins.alert_on_new_addresses(job, history=data_dir)

    write_stream_file(source, first_batch)
    run_job(Mode.CATCH_UP)
    for batch in remaining_batches:
        write_stream_file(source, batch)
    doomed.add(output)
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        run_job(Mode.CATCH_UP)

    assert_matches_sql(
        run_job(Mode.FINISH), load_sql_definition("login_new_address_job"), data_dir
    )


def parsed_lines_sql(case: Case) -> str:
    feed_queries = (load_sql_definition(f"{feed}_lines") for feed in case.feeds)
    return " UNION ALL ".join(
        f"SELECT seq, feed, line, ts, verdict FROM ({query})" for query in feed_queries
    )
