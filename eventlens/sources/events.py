"""SQL predicates that classify events, and readers that filter the event tables to valid rows.

String comparisons are exact: neither ``PV`` nor ``pv`` with a trailing space counts as a view.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.tables import (
    AD_CLICK_EVENTS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    WEB_REQUESTS,
)

IS_VIEW = "behavior = 'pv'"
IS_CART = "behavior = 'cart'"
IS_BUY = "behavior = 'buy'"
IS_REQUEST = "method = 'GET' AND url IS NOT NULL AND ts IS NOT NULL"
IS_FAILURE = "event_type = 'fail'"
IS_SUCCESS = "event_type = 'success'"
IS_CREATE = "event_type = 'create'"
IS_PAY = "event_type = 'pay'"


def read_views(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read page views with non-null ``ts`` and ``required_cols``."""
    return BEHAVIOR_EVENTS.read(spark, data_dir, "ts", *required_cols).filter(IS_VIEW)


def read_requests(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read GET requests with non-null ``url``, ``ts`` and ``required_cols``."""
    return WEB_REQUESTS.read(spark, data_dir, *required_cols).filter(IS_REQUEST)


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ad clicks with non-null ``user_id``, ``ad_id`` and ``ts``."""
    return AD_CLICK_EVENTS.read(spark, data_dir, "user_id", "ad_id", "ts")


def read_logins(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read login events with non-null ``user_id``, ``ts`` and ``required_cols``."""
    return LOGIN_EVENTS.read(spark, data_dir, "user_id", "ts", *required_cols)


def read_orders(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read order events with non-null ``order_id``, ``ts`` and ``required_cols``."""
    return ORDER_EVENTS.read(spark, data_dir, "order_id", "ts", *required_cols)
