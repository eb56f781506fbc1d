"""Out-of-order arrival and late-data metrics, for choosing a streaming job's watermark delay."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import Windows, millis_to_seconds
from eventlens.operators.lateness import count_late_drops, with_max_seen_ts
from eventlens.operators.ordered import Ordered, max_before
from eventlens.operators.quantiles import exact_quantiles
from eventlens.plans.items import ITEM_WINDOWS
from eventlens.session import materialize
from eventlens.sources.events import read_views
from eventlens.sources.feeds import FEEDS
from eventlens.sources.tables import MARKET_EVENTS


def late_drop_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = ITEM_WINDOWS,
    wait: int = 0,
) -> DataFrame:
    """Count the page views per window that a streaming job would keep or drop as late."""
    return count_late_drops(read_views(spark, data_dir), windows, wait)


def arrival_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's out-of-order rows and those whose lag exceeds its watermark delay."""
    logs = (
        feed.table.read(spark, data_dir, "ts").selectExpr(
            f"{index} AS log", "seq", "ts"
        )
        for index, feed in enumerate(FEEDS.values())
    )
    lags = with_max_seen_ts(reduce(DataFrame.unionByName, logs), ["log"]).select(
        "log",
        F.expr("greatest(clock, ts) - ts AS lag"),
        F.lit([feed.disorder for feed in FEEDS.values()])[F.col("log")].alias(
            "tolerated"
        ),
    )
    profile = lags.groupBy("log").agg(
        F.expr("count(*) AS event_count"),
        F.expr("count_if(lag > 0) AS out_of_order"),
        F.expr("count_if(lag > tolerated) AS beyond_delay"),
        F.expr("max(lag) AS max_lag"),
    )
    source = F.lit([feed.table.name for feed in FEEDS.values()])[F.col("log")]
    return profile.select(source.alias("source"), "*").drop("log")


def recommended_waits(
    spark: SparkSession,
    data_dir: str,
    *,
    per_mille: tuple[int, ...] = (900, 950, 990, 999, 1000),
) -> DataFrame:
    """Return the minimum watermark delay per table that keeps each ``per_mille`` share of events on time."""
    tables = [feed.table for feed in FEEDS.values()]
    logs = [
        table.read(spark, data_dir, "ts").selectExpr("seq", "ts", "1L AS count")
        for table in tables
    ]
    # Promotion events with the same arrival time are unordered. Break ties by ``ts`` so none makes another late.
    promotions = MARKET_EVENTS.read(spark, data_dir, "ts_ms")
    logs.append(
        promotions.groupBy(
            F.expr("arrived_ms AS seq"), millis_to_seconds("ts_ms")
        ).count()
    )
    events = reduce(
        DataFrame.unionByName,
        (log.withColumn("log", F.lit(index)) for index, log in enumerate(logs)),
    )

    with_max_ts = (
        Ordered.by(events, ["log"], ["seq", "ts"], row_id="seq")
        .scan(clock=max_before("ts"))
        .rows
    )
    lags = with_max_ts.groupBy("log", F.expr("greatest(clock, ts) - ts AS lag")).agg(
        F.expr("sum(count) AS cnt")
    )
    delays = exact_quantiles(materialize(lags, "lags"), ["log"], "lag", per_mille)
    source = F.lit([table.name for table in (*tables, MARKET_EVENTS)])[F.col("log")]
    return delays.withColumn("log", source).toDF(
        "source", "per_mille", "event_count", "wait_seconds", "on_time"
    )
