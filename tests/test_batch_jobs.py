"""Test that batch jobs maintaining output tables are idempotent and resumable."""

import pytest

from eventlens.definitions import load_sql_definition
from eventlens.files import Folder
from eventlens.jobs import archive, ingest, ledger, orders, visitors
from eventlens.sinks.tables import AppendTable, UpsertTable, read_output
from eventlens.sources.tables import (
    BEHAVIOR_EVENTS,
    LOG_LINES,
    ORDER_EVENTS,
    RECEIPT_EVENTS,
)
from tests.support import assert_matches_sql, make_df, collect_sorted


def test_overlapping_loads_do_not_create_duplicates(spark, awkward_data, tmp_path):
    lines = LOG_LINES.read(spark, awkward_data)

    for batch_df in (lines.filter("seq < 20000"), lines, lines):
        events = ingest.load_table(batch_df, str(tmp_path), feed="login")

    assert_matches_sql(events, load_sql_definition("ingest_logins"), awkward_data)
    quarantine_df = read_output(spark, f"{tmp_path}/quarantine")
    rejected_df = lines.filter("feed = 'login'").join(events, "seq", "left_anti")
    assert collect_sorted(quarantine_df.drop("verdict")) == collect_sorted(rejected_df)


def test_strict_validation_reports_first_bad_line_and_writes_no_output(spark, tmp_path):
    # The second and third lines are intentionally malformed.
    lines = make_df(
        spark,
        [(1, "order", "1,create,,5"), (2, "order", "1,create"), (3, "other", "x")],
        LOG_LINES.schema,
    )

    with pytest.raises(
        ingest.BadLineError, match="Line 2 of feed 'order' is short: '1,create'"
    ):
        ingest.check_lines(lines, str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []

    assert collect_sorted(
        ingest.check_lines(lines.filter("seq = 1"), str(tmp_path), strict=True)
    ) == [("order", "ok", 1, 1)]
    ingest.check_lines(lines, str(tmp_path))
    bad_lines = read_output(spark, f"{tmp_path}/bad_lines")
    assert collect_sorted(bad_lines) == [
        (2, "order", "1,create", "short"),
        (3, "other", "x", "unknown_feed"),
    ]


def test_backfill_overwrites_outputs(spark, tmp_path):
    events = make_df(
        spark, [(1, 7, "create", None, 10), (2, 7, "pay", "a", 20)], ORDER_EVENTS.schema
    )

    orders.backfill_order_status(events.filter("seq = 1"), str(tmp_path))
    assert collect_sorted(read_output(spark, f"{tmp_path}/no_pay")) == [
        (
            1,
            7,
            "no_pay",
            10,
            None,
            "Order 7, created at 1970-01-01 00:00:10 UTC, was not paid in time",
        )
    ]

    orders.backfill_order_status(events, str(tmp_path))
    assert collect_sorted(read_output(spark, f"{tmp_path}/paid")) == [
        (
            2,
            7,
            "paid",
            10,
            20,
            "Order 7, created at 1970-01-01 00:00:10, was paid at 1970-01-01 00:00:20 UTC",
        )
    ]
    assert collect_sorted(read_output(spark, f"{tmp_path}/no_pay")) == []
    assert (
        collect_sorted(read_output(spark, f"{tmp_path}/pay_without_open_order")) == []
    )


def test_hourly_merge_is_idempotent_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    history = [
        (1, 7, 1, 1, "pv", 10),
        (2, None, 1, 1, "pv", 10),
        (3, 7, 1, 1, "pv", 4000),
    ]
    late_lines = make_df(
        spark,
        [(4, "behavior", "7,1,1,pv,20"), (5, "behavior", "8,1,1,pv,30")],
        LOG_LINES.schema,
    )
    new_lines = make_df(spark, [(6, "behavior", "7,1,1,pv,90000")], LOG_LINES.schema)
    visitors.merge_hourly_events(
        make_df(spark, history, BEHAVIOR_EVENTS.schema), output_dir, increment="history"
    )

    def fail_write(*args):
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "write", fail_write)
        visitors.merge_hourly_lines(late_lines, output_dir, increment="late")
    assert collect_sorted(read_output(spark, f"{output_dir}/hours")) == [
        (3600, 2, 1),
        (7200, 1, 1),
    ]

    visitors.merge_hourly_lines(new_lines, output_dir, increment="new")
    for _ in range(2):
        hourly_df = visitors.merge_hourly_lines(
            late_lines, output_dir, increment="late"
        )
        assert collect_sorted(hourly_df) == [(3600, 4, 2), (7200, 1, 1), (93600, 1, 1)]
    assert (
        spark.read.parquet(f"{output_dir}/hours").filter("window_end = 7200").count()
        == 1
    )


def test_incremental_ledger_posting_matches_full_load(spark, tmp_path, monkeypatch):
    daily_batches = [
        [
            ("pay", 1, "a", 10),
            ("pay", 2, "a", 10),
            ("pay", 3, None, 20),
            ("receipt", 1, "b", 30),
        ],
        [
            ("receipt", 2, "a", 90_000),
            ("receipt", 3, None, 90_000),
            ("pay", 4, "b", 90_030),
        ],
        [("pay", 5, "a", 180_000), ("receipt", 4, "a", 180_010)],
    ]

    def post_entries(entries, dir_name):
        entries = make_df(
            spark, entries, "side STRING, seq BIGINT, tx_id STRING, ts BIGINT"
        )
        return collect_sorted(ledger.post_to_ledger(entries, str(tmp_path / dir_name)))

    def fail_write(*args):
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "write", fail_write)
        post_entries(daily_batches[0] + daily_batches[1], "daily")
    post_entries(daily_batches[2], "daily")

    assert (
        post_entries(daily_batches[1], "daily")
        == post_entries(sum(daily_batches, []), "at once")
        == [
            ("pay", 1, "a", 10, "cleared", 2, 89_990),
            ("pay", 2, "a", 10, "cleared", 4, 180_000),
            ("pay", 3, None, 20, "open", None, 179_990),
            ("pay", 4, "b", 90_030, "cleared", 1, 0),
            ("pay", 5, "a", 180_000, "open", None, 10),
            ("receipt", 1, "b", 30, "cleared", 4, 90_000),
            ("receipt", 2, "a", 90_000, "cleared", 1, 0),
            ("receipt", 3, None, 90_000, "open", None, 90_010),
            ("receipt", 4, "a", 180_010, "cleared", 2, 0),
        ]
    )
    assert read_output(spark, f"{tmp_path}/daily/cleared").count() == 3


def test_archive_partitions_late_events_flags_duplicates_and_compacts(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    original_publish = Folder.publish
    initial_rows = [
        (1, "a", "card", 10),
        (2, "a", "card", 10),
        (3, None, "card", None),
        (4, "b", None, 200_000),
    ]
    # The last line is intentionally malformed.
    lines = [
        (seq, "receipt", line)
        for seq, line in enumerate(["a,card,10", "c,,90000", "c,,90000", "x"], 1)
    ]
    archive.archive_events(
        make_df(spark, initial_rows, RECEIPT_EVENTS.schema),
        output_dir,
        feed="receipt",
        utc_offset=0,
    )
    unaffected_files = sorted((tmp_path / "receipt" / "day_start=172800").rglob("*"))

    def fail_after_first_partition(directory, staged, name):
        original_publish(directory, staged, name)
        if name.startswith("day_start="):
            raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish", fail_after_first_partition)
        archive.archive_lines(
            make_df(spark, lines, LOG_LINES.schema), output_dir, utc_offset=0
        )
    for _ in range(2):
        daily_df = archive.archive_lines(
            make_df(spark, lines, LOG_LINES.schema),
            output_dir,
            utc_offset=0,
            max_loads=1,
        )
        assert collect_sorted(daily_df.drop("feed")) == [
            (None, 1, 0, 0),
            (0, 3, 1, 2),
            (86400, 2, 2, 1),
            (172800, 1, 0, 0),
        ]

    assert len(read_output(spark, f"{output_dir}/receipt").inputFiles()) == 4
    assert (
        sorted((tmp_path / "receipt" / "day_start=172800").rglob("*"))
        == unaffected_files
    )
    assert collect_sorted(read_output(spark, f"{output_dir}/quarantine")) == [
        (4, "receipt", "x", "short")
    ]
