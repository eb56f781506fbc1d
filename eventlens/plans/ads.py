"""Ad click reports: clicks by province, billable clicks under the daily cap, and purchase attribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import message
from eventlens.functions.times import HOUR, SHOP_UTC_OFFSET, Windows, hour_end
from eventlens.operators.joins import asof_join
from eventlens.operators.quota import DailyQuota
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import windowed_count
from eventlens.session import materialize
from eventlens.sources.events import IS_BUY, read_clicks
from eventlens.sources.tables import AD_CLICK_EVENTS, BEHAVIOR_EVENTS

# The cap is exclusive: a user's 100th click on the same ad in a day is the first one dropped.
CLICK_CAP = 100
AD_WINDOWS = Windows(HOUR, 5)


def click_quota(cap: int = CLICK_CAP, utc_offset: int = SHOP_UTC_OFFSET) -> DailyQuota:
    return DailyQuota(("user_id", "ad_id"), cap, utc_offset)


def blacklist_message(cap: int) -> Column:
    return message(
        f"User {{user_id}} reached {cap} clicks on ad {{ad_id}} and is blacklisted for the rest of the day"
    )


def ad_clicks_by_province(
    spark: SparkSession, data_dir: str, *, windows: Windows = AD_WINDOWS
) -> DataFrame:
    """Count all clicks per province and window."""
    return windowed_count(
        AD_CLICK_EVENTS.read(spark, data_dir, "ts"), ["province"], windows
    )


def ad_clicks_by_province_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = AD_WINDOWS,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Count the clicks within the daily cap per province and window."""
    return windowed_count(
        click_quota(cap, utc_offset).passing(read_clicks(spark, data_dir)),
        ["province"],
        windows,
    )


def click_blacklist_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Number clicks per user, ad and day, and mark each as ``pass`` or ``drop`` for billing."""
    numbered = click_quota(cap, utc_offset).number(read_clicks(spark, data_dir))
    return numbered.selectExpr(
        "seq",
        "user_id",
        "ad_id",
        "ts",
        "event_no AS click_no",
        "IF(passes, 'pass', 'drop') AS outcome",
    )


def click_blacklist_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Return one warning for each user, ad and day that reached the cap, at the first dropped click."""
    quota = click_quota(cap, utc_offset)
    clicks = read_clicks(spark, data_dir)
    dropped_counts = quota.usage(clicks).filter("dropped > 0").drop("passed")
    return (
        quota.breaches(clicks)
        .join(dropped_counts, quota.day_keys)
        .select("*", blacklist_message(cap))
    )


def ad_fraud_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Count billable clicks and clicks dropped by the cap, per ad and day."""
    usage = click_quota(cap, utc_offset).usage(read_clicks(spark, data_dir))
    ad_totals = usage.groupBy("day_start", "ad_id").agg(
        F.expr("sum(passed) AS passed"),
        F.expr("sum(dropped) AS dropped"),
        F.expr("count(*) AS clickers"),
        F.expr("count_if(dropped > 0) AS blacklisted"),
    )
    return ad_totals.selectExpr("*", "dropped / (passed + dropped) AS dropped_share")


def top_ads_by_province(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 5,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Return the most clicked ads per province and hour, counting only clicks within the cap."""
    billable_clicks = click_quota(cap, utc_offset).passing(read_clicks(spark, data_dir))
    counts = billable_clicks.groupBy(hour_end(), "province", "ad_id").agg(
        F.expr("count(*) AS cnt")
    )
    return top_n(counts, ["window_end", "province"], "cnt", "ad_id", top)


def ad_click_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = HOUR,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Attribute each purchase to the buyer's last billable ad click in the preceding ``lookback`` seconds."""
    clicks = read_clicks(spark, data_dir).select("seq", "user_id", "ad_id", "ts")
    billable_clicks = materialize(
        click_quota(cap, utc_offset).passing(clicks), "passed-clicks"
    )
    purchases = BEHAVIOR_EVENTS.read(spark, data_dir, "user_id", "ts").filter(IS_BUY)
    attributed = asof_join(
        purchases.select("seq", "user_id", "item_id", "ts"),
        billable_clicks,
        ["user_id"],
        lookback,
    )
    return attributed.selectExpr(
        "seq AS buy_seq",
        "user_id",
        "item_id",
        "ts AS buy_ts",
        "match.seq AS click_seq",
        "match.ad_id",
        "match.ts AS click_ts",
    )
