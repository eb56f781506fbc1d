"""Tests for table sinks, including idempotent batch writes and recovery from partial writes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from eventlens.sinks.tables import (
    AppendTable,
    DailyTable,
    SnapshotTable,
    UpsertTable,
    read_output,
)
from tests.support import make_df, collect_sorted

SCHEMA = "key BIGINT, value STRING"


def list_visible_entries(directory):
    return sorted(
        entry.name for entry in directory.iterdir() if entry.name[0] not in "._"
    )


def test_replayed_batch_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_sorted(table.read()) == []

    for batch_id, value in [(0, "a"), (1, "b"), (1, "again")]:
        table.write(make_df(spark, [(1, value)], SCHEMA), batch_id)

    assert collect_sorted(table.read()) == [(1, "a"), (1, "b")]
    assert collect_sorted(spark.read.parquet(table.folder.path).drop("batch")) == [
        (1, "a"),
        (1, "b"),
    ]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    table.write(make_df(spark, [(1, "old")], SCHEMA))

    with pytest.raises(PySparkException):
        table.write(
            spark.range(4).selectExpr(
                "id AS key", "IF(id = 3, raise_error('stop'), 'half') AS value"
            )
        )
    assert collect_sorted(table.read()) == [(1, "old")]

    table.write(make_df(spark, [(1, None), (None, "new")], SCHEMA))
    assert collect_sorted(read_output(spark, str(tmp_path))) == [
        (None, "new"),
        (1, None),
    ]


def test_compaction_keeps_latest_rows_and_drops_expired_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, keys=["key"], compact_every=2)

    for batch_id in range(6):
        table.write(
            make_df(spark, [(batch_id, "once"), (99, str(batch_id))], SCHEMA),
            batch_id,
            keep="key != 1",
        )

    assert collect_sorted(table.read()) == [
        *((key, "once") for key in (0, 2, 3, 4, 5)),
        (99, "5"),
    ]
    assert collect_sorted(
        table.read(before=4, matching=spark.range(99, 100).toDF("key"))
    ) == [(99, "3")]
    assert list_visible_entries(tmp_path) == [
        "batch=2",
        "batch=3",
        "batch=4",
        "batch=5",
    ]


def test_tiered_compaction_limits_read_and_write_amplification(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, keys=["key"], tiered=True, compact_every=4
    )
    rows_written = 0

    for batch_id in range(40):
        table.write(
            make_df(spark, [(batch_id, "once"), (-1, str(batch_id))], SCHEMA).coalesce(
                1
            ),
            batch_id,
        )
        rows_written += pq.read_table(tmp_path / f"batch={batch_id}").num_rows
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 4
        assert len(list_visible_entries(tmp_path)) <= 8

    assert collect_sorted(read_output(spark, str(tmp_path))) == [
        (-1, "39"),
        *((key, "once") for key in range(40)),
    ]
    assert rows_written < 200


def test_read_prunes_partitions_by_key(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, keys=["key"], partitions={"bucket": "key % 4"}
    )
    for rows in ([(key, "old") for key in range(8)], [], [(1, "new")]):
        table.write(make_df(spark, rows, SCHEMA))
    assert read_output(spark, str(tmp_path)).count() == 8

    # Corrupt the other partitions so the read fails unless they are pruned.
    for file in tmp_path.glob("batch=*/bucket=[023]/*.parquet"):
        file.write_text("not Parquet")

    assert collect_sorted(
        table.read(matching=make_df(spark, [(1,), (5,)], "key BIGINT"))
    ) == [(1, "new"), (5, "old")]


def test_snapshot_writer_deletes_only_its_own_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).write(
        make_df(spark, [(0, "earlier run")], SCHEMA)
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)

    for version in (1, 2, 3):
        table.write(make_df(spark, [(version, "this run")], SCHEMA))

    assert list_visible_entries(tmp_path) == ["version-0", "version-2", "version-3"]
    assert collect_sorted(table.read()) == [(3, "this run")]
    assert collect_sorted(table.read(before=3)) == [(2, "this run")]


def test_daily_table_write_returns_only_affected_partitions(spark, tmp_path):
    schema = "day_start BIGINT, value STRING"
    table = DailyTable(spark, str(tmp_path), schema)
    table.write(make_df(spark, [(-86400, "a"), (0, "b")], schema), "first")

    for _ in range(2):
        assert collect_sorted(
            table.write(make_df(spark, [(0, "c")], schema), "../10:00")
        ) == [(0, "b"), (0, "c")]
    assert read_output(spark, str(tmp_path)).count() == 3
