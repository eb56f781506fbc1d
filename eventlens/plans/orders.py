"""Order payment status, timeouts and payment delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import (
    MINUTE,
    SHOP_UTC_OFFSET,
    Windows,
    day_start,
    hour_end,
)
from eventlens.operators.sequences import followed_by, track_open_state
from eventlens.operators.windows import sum_overlapping_spans, explode_windows
from eventlens.sources.events import IS_CREATE, IS_PAY, read_orders

PAY_TIMEOUT = 15 * MINUTE


def classify_creates(orders: DataFrame, timeout: int = PAY_TIMEOUT) -> DataFrame:
    """Label each create event ``paid`` if a payment follows in under ``timeout`` seconds, otherwise ``timeout``."""
    return followed_by(orders, ["order_id"], IS_CREATE, IS_PAY, timeout).selectExpr(
        "seq AS create_seq",
        "order_id",
        "IF(then_ts IS NULL, 'timeout', 'paid') AS outcome",
        "ts AS create_ts",
        "then_ts AS pay_ts",
    )


def classify_order_events(orders: DataFrame, timeout: int = PAY_TIMEOUT) -> DataFrame:
    """Each pay as ``paid`` or ``pay_without_open_order``; each create that nothing follows in time as ``no_pay``.

    Unlike in ``create_outcomes``, a pay at exactly ``timeout`` is in time, a second create replaces the
    first, and a pay closes the order.
    """
    states = track_open_state(orders, ["order_id"], IS_CREATE, IS_PAY, timeout)
    return states.filter("ended_ts IS NULL").selectExpr(
        "seq",
        "order_id",
        "IF(is_open, 'no_pay', IF(opened_ts IS NULL, 'pay_without_open_order', 'paid')) AS outcome",
        "IF(is_open, ts, opened_ts) AS create_ts",
        "IF(is_open, NULL, ts) AS pay_ts",
    )


def order_paid_in_time(
    spark: SparkSession, data_dir: str, *, timeout: int = PAY_TIMEOUT
) -> DataFrame:
    """Return create events followed by a payment before the timeout."""
    return (
        classify_creates(read_orders(spark, data_dir), timeout)
        .filter("outcome = 'paid'")
        .drop("outcome")
    )


def order_timeouts(
    spark: SparkSession, data_dir: str, *, timeout: int = PAY_TIMEOUT
) -> DataFrame:
    """Return create events that timed out without a payment, with their deadlines."""
    unpaid = classify_creates(read_orders(spark, data_dir), timeout).filter(
        "outcome = 'timeout'"
    )
    return unpaid.selectExpr(
        "create_seq", "order_id", "create_ts", f"create_ts + {timeout} AS deadline"
    )


def order_status(
    spark: SparkSession, data_dir: str, *, timeout: int = PAY_TIMEOUT
) -> DataFrame:
    """Classify order events as paid, unpaid, or paid without an open order."""
    return classify_order_events(read_orders(spark, data_dir), timeout)


def order_timeout_rate(
    spark: SparkSession, data_dir: str, *, timeout: int = PAY_TIMEOUT
) -> DataFrame:
    """Return paid and timed-out order counts, timeout rate and mean payment delay per creation hour."""
    outcomes = classify_creates(read_orders(spark, data_dir), timeout)
    return outcomes.groupBy(hour_end("create_ts")).agg(
        F.expr("count(pay_ts) AS paid"),
        F.expr("count_if(pay_ts IS NULL) AS timed_out"),
        F.expr("count_if(pay_ts IS NULL) / count(*) AS timeout_rate"),
        F.expr(
            "sum(pay_ts - create_ts) / nullif(count(pay_ts), 0) AS mean_pay_seconds"
        ),
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, *, timeout: int = PAY_TIMEOUT
) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary."""
    windows = Windows(MINUTE, MINUTE)
    open_orders = track_open_state(
        read_orders(spark, data_dir), ["order_id"], IS_CREATE, IS_PAY, timeout
    ).filter("is_open")
    first_minute = windows.first_end("ts - 1")
    last_minute = windows.first_end(f"coalesce(ended_ts, ts + {timeout}) - 1") - MINUTE
    spans = open_orders.groupBy(
        first_minute.alias("first_end"), last_minute.alias("last_end")
    ).count()
    return explode_windows(sum_overlapping_spans(spans, [], windows), windows).toDF(
        "minute_ts", "open_orders"
    )


def pay_delay_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Estimate daily percentiles of creation-to-payment delay, with relative rank error at most ``1 / accuracy``."""
    orders = read_orders(spark, data_dir).groupBy("order_id")
    first_timestamps = orders.agg(
        F.expr(f"min(ts) FILTER (WHERE {IS_CREATE}) AS create_ts"),
        F.expr(f"min(ts) FILTER (WHERE {IS_PAY}) AS pay_ts"),
    )
    delays = F.percentile_approx(
        F.expr("pay_ts - create_ts"), [percent / 100 for percent in percents], accuracy
    )
    orders_by_day = first_timestamps.filter("pay_ts >= create_ts").groupBy(
        day_start("create_ts", utc_offset)
    )
    summaries = orders_by_day.agg(
        F.expr("count(*) AS order_count"), delays.alias("delays")
    )
    quantiles = F.inline(F.arrays_zip(F.lit(list(percents)), "delays")).alias(
        "pct", "delay_seconds"
    )
    daily_quantiles = summaries.select("*", quantiles)
    return daily_quantiles.selectExpr(
        "day_start", "bigint(pct) AS pct", "order_count", "delay_seconds"
    )
