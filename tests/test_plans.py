"""Test physical plan properties that affect performance at scale."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from eventlens import catalog
from eventlens.operators.joins import Interval, interval_join, lookup_join
from eventlens.operators.ordered import MIN_SLICE_ROWS_KEY
from eventlens.session import scratch_path
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.tables import LOG_LINES

REPORTS = catalog.discover_reports()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_hot_items_prunes_columns_and_ranks_before_shuffle(spark, sample_data, plan_of):
    plan = plan_of(REPORTS["hot_items"](spark, sample_data))

    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "name", ["url_counts", "ad_clicks_by_province", "channel_behavior_counts"]
)
def test_windows_are_expanded_after_the_last_shuffle(spark, sample_data, plan_of, name):
    operators = re.findall(
        r"Exchange|Generate|Expand",
        plan_of(REPORTS[name](spark, sample_data), "simple"),
    )

    assert (
        operators[0] == "Generate"
        and operators.count("Exchange") == 2
        and "Expand" not in operators
    )


@pytest.mark.parametrize(
    "name",
    [
        "click_blacklist_filter",
        "login_fail_triples",
        "order_status",
        "reconcile_matched",
    ],
)
def test_sequence_rules_shuffle_once_without_joins_or_python_udfs(
    spark, sample_data, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, sample_data), "simple")

    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "limit"), [("click_blacklist_warnings", 100), ("top_ads_by_province", 99)]
)
def test_click_cap_limits_rows_before_shuffle(spark, sample_data, plan_of, name, limit):
    assert f"row_number(), {limit}, Partial" in plan_of(
        REPORTS[name](spark, sample_data)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("reconciliation_summary", {"order_events": 1, "receipt_events": 1}),
        ("login_anomaly_scores", {"login_events": 1}),
        ("login_detector_comparison", {"login_events": 1}),
        # The second scan reads the known IP addresses, which do not require ordering.
        ("login_takeover_alerts", {"login_events": 2}),
    ],
)
def test_chained_hot_key_scans_do_not_reread_source_tables(
    spark, awkward_data, plan_of, name, scans
):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    plan = plan_of(REPORTS[name](session, awkward_data), "simple")

    assert (
        "hot-rows" in plan
        and Counter(re.findall(r"(\w+_events)\.parquet", plan)) == scans
    )


def test_bursts_scan_logins_once_without_python_udfs(spark, sample_data, plan_of):
    bursts_df = REPORTS["login_fail_bursts"](spark, sample_data)
    bursts_df.collect()

    plan = plan_of(bursts_df, "simple").partition("Initial Plan")[0]

    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow", plan)
    assert re.search(r"hashpartitioning\(user_id\S+ stop\S+ block", plan)


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "64k")
    skewed_df = session.range(300_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )

    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    ).withColumn("task", F.spark_partition_id())
    partition_counts_df = joined_df.groupBy("task").agg(
        F.expr("count_if(count > 1 AND id >= 0) AS hot_rows")
    )

    assert max(row.hot_rows for row in partition_counts_df.collect()) < 100_000
    assert "skew=true" in plan_of(partition_counts_df, "simple")


def test_interval_join_splits_hot_key_with_identical_timestamps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "64k")
    left_df = session.range(300_000, numPartitions=8).selectExpr(
        "id AS seq", "IF(id % 10 = 0, id, 0) AS key", "9L AS ts"
    )
    right_df = session.range(100).selectExpr(
        "id AS seq", "id AS key", "9 + id % 2 AS ts"
    )

    joined_df = interval_join(left_df, right_df, "key", Interval(3, 5)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = [
        row.pairs
        for row in joined_df.groupBy("task")
        .agg(F.expr("count_if(left.seq >= 0) AS pairs"))
        .collect()
    ]

    assert sum(partition_counts) == 270_010 and max(partition_counts) < 100_000


def test_parser_splits_each_line_once(spark, sample_data, plan_of):
    events_df = BEHAVIOR.events(LOG_LINES.read(spark, sample_data)).filter(
        "behavior = 'pv'"
    )

    assert plan_of(events_df, "simple").count("split(") == 1


def test_scratch_path_uses_shared_checkpoint_directory(spark):
    assert scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "test")
