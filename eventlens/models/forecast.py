"""Next-day traffic forecast for capacity planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import DAY, HOUR
from eventlens.models import CUTOFF_TS
from eventlens.session import materialize
from eventlens.sources.events import read_views

# Exponential decay factor: the weight of a day relative to the following day.
_DAILY_DECAY = 0.9


def page_view_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: int = CUTOFF_TS
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` page views for each of the 24 hours starting at ``cutoff``.

    Each forecast is the weighted median of the same hour across all earlier days with views. Days are weighted
    by recency (relative to the last day with views) and by how many of their hours were busy, which makes the result
    robust to traffic spikes and outlier timestamps. Hours with sparse history fall back to the median of all hours.
    """
    views = read_views(spark, data_dir).filter(f"ts < {cutoff + DAY}")
    offsets = views.selectExpr(
        "ts", f"pmod(pmod(ts, {DAY}) - {cutoff}, {DAY}) AS second"
    )
    hourly = offsets.groupBy(
        F.expr(f"(ts - second - {cutoff}) div {DAY} AS day"),
        F.expr(f"second div {HOUR} AS slot"),
    )
    # After this aggregation there is one row per hour, regardless of traffic volume.
    hourly = materialize(hourly.agg(F.expr("count(*) AS views")), "hourly-views")
    observations = _build_weighted_observations(hourly.filter("day < 0"))

    # Each median includes a prior with the same weight as a day with a single view.
    zero_prior = spark.sql("SELECT 0L AS slot, 0L AS views, 1D AS weight")
    global_median = _compute_weighted_medians(
        observations.withColumn("slot", F.lit(0)).unionByName(zero_prior)
    )
    priors = global_median.selectExpr(
        "explode(sequence(0L, 23L)) AS slot", "views", "1D AS weight"
    )
    actual = hourly.filter("day = 0").selectExpr("slot", "views AS actual")
    return (
        _compute_weighted_medians(observations.unionByName(priors))
        .join(actual, "slot", "left")
        .selectExpr(
            f"{cutoff} + (slot + 1) * {HOUR} AS window_end",
            "coalesce(actual, 0) AS actual",
            "double(views) AS forecast",
        )
    )


def _build_weighted_observations(hourly: DataFrame) -> DataFrame:
    """Return ``slot, views, weight`` per hour, zero-filling gaps unless they border a day with no views."""
    daily = hourly.groupBy("day").agg(
        F.expr("map_from_entries(collect_list(struct(slot, views))) AS by_slot"),
        F.expr("min(slot) AS first_slot"),
        F.expr("max(slot) AS last_slot"),
        F.expr("sum(floor(log2(1.5D + views))) AS evidence"),
    )
    slot_ranges = daily.selectExpr(
        "by_slot",
        "IF(lag(day) OVER (ORDER BY day) = day - 1, 0, first_slot) AS first_slot",
        "IF(lead(day, 1, 0) OVER (ORDER BY day) = day + 1, 23, last_slot) AS last_slot",
        f"evidence * pow({_DAILY_DECAY}, max(day) OVER () - day) AS weight",
    )
    slots = slot_ranges.selectExpr(
        "explode(sequence(first_slot, last_slot)) AS slot", "by_slot", "weight"
    )
    return slots.selectExpr("slot", "coalesce(by_slot[slot], 0) AS views", "weight")


def _compute_weighted_medians(observations: DataFrame) -> DataFrame:
    """Return, per ``slot``, the smallest ``views`` at which the cumulative weight reaches half of the total."""
    weight_share = "sum(weight) OVER (PARTITION BY slot ORDER BY views, weight) / sum(weight) OVER (PARTITION BY slot)"
    cumulative = observations.selectExpr("slot", "views", f"{weight_share} AS share")
    return (
        cumulative.filter("share >= 0.5")
        .groupBy("slot")
        .agg(F.expr("min(views) AS views"))
    )
