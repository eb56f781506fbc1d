"""Account risk signals from logins, ad clicks and shared IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import SHOP_UTC_OFFSET, day_start
from eventlens.operators.graph import find_connected_components, find_nearest_sources
from eventlens.plans.ads import CLICK_CAP, click_quota
from eventlens.plans.logins import detect_failure_pairs
from eventlens.sources.events import IS_FAILURE, IS_SUCCESS, read_clicks, read_logins
from eventlens.sources.tables import LOGIN_EVENTS


def user_risk_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Aggregate login-failure alerts and ad-click warnings per user and day."""
    alerts = detect_failure_pairs(read_logins(spark, data_dir)).selectExpr(
        "user_id", "second_ts AS ts", "true AS is_login"
    )
    warnings = click_quota(cap, utc_offset).breaches(read_clicks(spark, data_dir))
    signals = alerts.unionByName(
        warnings.selectExpr("user_id", "ts", "false AS is_login")
    )
    return signals.groupBy("user_id", day_start("ts", utc_offset)).agg(
        F.expr("count_if(is_login) AS login_alerts"),
        F.expr("count_if(NOT is_login) AS click_warnings"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
    )


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared failed-login IPs, so each attack is reported as one case."""
    components = find_connected_components(
        _read_user_ip_edges(spark, data_dir, IS_FAILURE)
    )
    return components.toDF("user_id", "ring_id", "ring_users", "ring_ips")


def blacklist_neighbour_hops(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Find accounts linked to blacklisted ad clickers by shared login IPs, with the nearest offender and hop count."""
    usage = click_quota(cap, utc_offset).usage(read_clicks(spark, data_dir))
    offenders = usage.filter("dropped > 0").selectExpr("user_id AS member")
    return find_nearest_sources(
        _read_user_ip_edges(spark, data_dir, IS_SUCCESS), offenders
    ).toDF("user_id", "hops", "offender_id")


def _read_user_ip_edges(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    logins = LOGIN_EVENTS.read(spark, data_dir, "user_id", "ip").filter(condition)
    return logins.selectExpr("user_id AS member", "ip AS hub")
