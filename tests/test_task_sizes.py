"""Tests that task count scales with the backlog while task size stays bounded. All rows are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from eventlens.functions.times import Windows
from eventlens.jobs import archive, items, traffic
from eventlens.session import ROWS_PER_TASK
from eventlens.sinks.tables import read_output
from eventlens.sources.tables import BEHAVIOR_EVENTS, RECEIPT_EVENTS
from eventlens.streaming.job import Job, Mode
from eventlens.streaming.watermarks import repartition_by_key_and_hour
from tests.support import write_stream_file, make_df, sort_rows, collect_sorted


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "20")
    return session


def count_state_partitions(output: Path) -> int:
    return len(list(output.glob("_checkpoint/queries/main/state/0/[0-9]*")))


@pytest.mark.parametrize(("users", "partitions"), [(10, 4), (70, 7)])
def test_sessionization_state_partitions_scale_with_backlog(
    small_tasks, tmp_path, users, partitions
):
    source, output = tmp_path / "in", tmp_path / "out"
    backlog = [
        (2 * user + i, user, 5, 1, "pv", 3000 + 1800 * i)
        for user in range(users)
        for i in (0, 1)
    ]
    write_stream_file(source, backlog, BEHAVIOR_EVENTS)
    traffic.cut_sessions(Job(small_tasks, str(source), str(output)))
    write_stream_file(
        source,
        [(1000 + user, user, 5, 1, "buy", 5000) for user in range(users)],
        BEHAVIOR_EVENTS,
    )

    sessions_df = traffic.cut_sessions(
        Job(small_tasks, str(source), str(output), mode=Mode.FINISH)
    )

    assert collect_sorted(sessions_df) == [
        (user, 3000, 5000, 3, 2, 1) for user in range(users)
    ]
    assert count_state_partitions(output) == partitions
    assert small_tasks.conf.get("spark.sql.shuffle.partitions") == "4"


def test_sessionization_starts_without_input_files(spark, tmp_path):
    assert (
        collect_sorted(
            traffic.cut_sessions(Job(spark, f"{tmp_path}/in-*", f"{tmp_path}/out"))
        )
        == []
    )


def test_repartition_balances_single_partition_with_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    events_df = session.range(40_000, numPartitions=1).selectExpr(
        "IF(id % 10 = 0, id, 0) AS user_id", "id * 100 AS ts"
    )

    task_sizes_df = (
        repartition_by_key_and_hour(events_df, ["user_id"])
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
    )

    assert max(size for _, size in task_sizes_df.collect()) < 12_000


def test_archive_shuffles_once_per_load(spark, tmp_path, monkeypatch, capsys):
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    receipts_df = make_df(
        spark,
        [(seq, f"t{seq % 5}", "card", 10) for seq in range(9)],
        RECEIPT_EVENTS.schema,
    )

    daily_stats_df = archive.archive_events(
        receipts_df, str(tmp_path), feed="receipt", utc_offset=0
    )

    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted(daily_stats_df) == [("receipt", 0, 9, 0, 4)]


def test_archive_flags_heavily_duplicated_rows_without_partition_skew(
    small_tasks, tmp_path
):
    hot_keys = [(None, None, None), ("probe", "card", 10)]
    rows = [
        (
            seq,
            *(
                hot_keys[seq % 2]
                if seq % 3
                else (f"t{seq % 50}", None, seq % 50 * 9000)
            ),
        )
        for seq in range(600)
    ]

    for batch in (rows[200:], rows):
        receipts_df = small_tasks.createDataFrame(batch, RECEIPT_EVENTS.schema)
        archive.archive_events(receipts_df, str(tmp_path), feed="receipt")

    archived_df = read_output(small_tasks, f"{tmp_path}/receipt")
    first_occurrences = {row[1:]: row for row in reversed(rows[200:] + rows[:200])}
    expected = sort_rows((*row, row != first_occurrences[row[1:]]) for row in rows)
    assert collect_sorted(archived_df.drop("source", "day_start")) == expected
    assert (
        max(
            size
            for _, size in archived_df.groupBy(F.input_file_name()).count().collect()
        )
        < 100
    )


def test_sql_ranking_state_partitions_account_for_overlapping_windows(
    small_tasks, tmp_path
):
    source, output = tmp_path / "in", tmp_path / "out"

    def run_ranking(first_seq, viewed_items):
        lines = [("behavior", f"1,{item},1,pv,100") for item in viewed_items] + [
            ("receipt", "a,card,100")
        ] * 50
        write_stream_file(
            source, [(seq, *line) for seq, line in enumerate(lines, first_seq)]
        )
        job = Job(small_tasks, str(source), str(output))
        return collect_sorted(
            items.rank_items_in_sql(job, windows=Windows(120, 60), top=2)
        )

    assert run_ranking(0, [*range(58), 7, 7]) == [
        (end, *row) for end in (120, 180) for row in [(1, 7, 3), (2, 0, 1)]
    ]
    # Item 0 gains a view but drops out of the top 2, while item 7 stays in with no new views.
    new_views = [0, 8, 8, 8, 9, 9]
    assert run_ranking(1000, new_views) == [
        (end, *row) for end in (120, 180) for row in [(1, 8, 4), (2, 7, 3)]
    ]
    assert count_state_partitions(output) == 6
