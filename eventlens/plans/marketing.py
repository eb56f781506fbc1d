"""Performance metrics for the app's promotion channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR, Windows, millis_to_seconds
from eventlens.operators.sequences import compute_funnel_depth
from eventlens.operators.windows import windowed_count
from eventlens.sources.tables import MARKET_EVENTS

CHANNEL_KEYS = ("channel", "behavior")
CHANNEL_WINDOWS = Windows(HOUR, 5)

# Install funnel steps in order, mapped to their output column names.
INSTALL_STEPS = {
    "CLICK": "clicked",
    "DOWNLOAD": "downloaded",
    "INSTALL": "installed",
    "UNINSTALL": "uninstalled",
}


def channel_behavior_counts(
    spark: SparkSession, data_dir: str, *, windows: Windows = CHANNEL_WINDOWS
) -> DataFrame:
    """Count promotion events per channel and behaviour, windowed by event time rather than arrival time."""
    events = MARKET_EVENTS.read(spark, data_dir, "ts_ms").select(
        *CHANNEL_KEYS, millis_to_seconds("ts_ms")
    )
    return windowed_count(events, CHANNEL_KEYS, windows)


def channel_install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per channel who reached each funnel step in order: click, download, install, uninstall."""
    events = MARKET_EVENTS.read(spark, data_dir, "user_id", "channel", "ts_ms")
    step = F.array_position(F.lit(list(INSTALL_STEPS)), F.col("behavior")).alias("step")
    # Break ties within the same millisecond by funnel step order.
    steps = events.select(
        "channel", "user_id", F.struct("ts_ms", step).alias("moment")
    ).distinct()
    step_numbers = range(1, len(INSTALL_STEPS) + 1)
    depths = compute_funnel_depth(
        steps,
        ["channel", "user_id"],
        [f"moment.step = {number}" for number in step_numbers],
        ["moment"],
    )
    step_counts = [
        F.expr(f"count_if(depth > {index}) AS {name}")
        for index, name in enumerate(INSTALL_STEPS.values())
    ]
    return (
        depths.groupBy("channel")
        .agg(*step_counts)
        .selectExpr("*", "installed / clicked AS install_rate")
    )
