"""Early warning of click fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import DAY, SHOP_UTC_OFFSET
from eventlens.models.classifier import fit_and_score
from eventlens.plans.ads import CLICK_CAP, click_quota
from eventlens.session import materialize
from eventlens.sources.events import read_clicks

# 8 March 2025, 00:00 in the shop's time zone.
FIRST_SCORED_DAY = 1741363200


def click_cap_early_warning(
    spark: SparkSession,
    data_dir: str,
    *,
    first_scored_day: int = FIRST_SCORED_DAY,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Predict the probability that a user reaches the daily click cap on an ad, as of their tenth click that day.

    Trains on days before ``first_scored_day`` and scores the rest. The features are the time taken for the first
    ten clicks and whether enough of the day remains to reach the cap at that rate.
    """
    quota = click_quota(cap, utc_offset)
    ranked_df = quota.earliest(read_clicks(spark, data_dir), max(cap, 10))
    daily_df = ranked_df.groupBy(*quota.day_keys).agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("min(ts) FILTER (WHERE event_no = 10) AS tenth_ts"),
        F.expr(f"max(event_no) > {quota.allowed} AS label"),
    )
    examples_df = materialize(daily_df.filter("tenth_ts IS NOT NULL"), "click-cases")

    elapsed_seconds = "(tenth_ts - first_ts + 1)"
    time_shortfall = f"least(0, ln((day_start + {DAY} - tenth_ts) / ({elapsed_seconds} * {cap} / 10)))"
    is_train = f"day_start < {first_scored_day}"
    scored_df = fit_and_score(
        examples_df.filter(is_train),
        examples_df.filter(f"NOT {is_train}"),
        [f"ln{elapsed_seconds}", time_shortfall],
    )
    return scored_df.select(*quota.day_keys, "tenth_ts", "score")
