"""Streaming jobs for order timeouts, cart abandonment and current order state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import all_not_null
from eventlens.operators.sequences import followed_by
from eventlens.plans.orders import PAY_TIMEOUT, classify_creates, classify_order_events
from eventlens.session import scratch_path
from eventlens.sinks.routing import OutcomeRouter
from eventlens.sinks.tables import AppendTable, SnapshotTable, UpsertTable
from eventlens.sources.events import IS_BUY, IS_CART, IS_CREATE, IS_PAY
from eventlens.sources.feeds import BEHAVIOR, ORDER
from eventlens.sources.tables import BEHAVIOR_EVENTS, ORDER_EVENTS
from eventlens.streaming.job import Job
from eventlens.streaming.rules import Rule, run_rule

CREATE_SCHEMA = "create_seq BIGINT, order_id BIGINT, outcome STRING, create_ts BIGINT, pay_ts BIGINT"
STATUS_SCHEMA = (
    "seq BIGINT, order_id BIGINT, outcome STRING, create_ts BIGINT, pay_ts BIGINT"
)
CART_SCHEMA = (
    "seq BIGINT, user_id BIGINT, item_id BIGINT, cart_ts BIGINT, deadline BIGINT"
)

_PAID_MESSAGE = "Order {order_id}, created at {create_ts}, was paid at {pay_ts} UTC"
CREATE_OUTCOME_MESSAGES = {
    "paid": _PAID_MESSAGE,
    "timeout": "Order {order_id}, created at {create_ts} UTC, timed out",
}
ORDER_OUTCOME_MESSAGES = {
    "paid": _PAID_MESSAGE,
    "no_pay": "Order {order_id}, created at {create_ts} UTC, was not paid in time",
    "pay_without_open_order": "Order {order_id} was paid at {pay_ts} UTC, but was not open then",
}


def watch_order_timeouts(
    job: Job, *, timeout: int = PAY_TIMEOUT, wait: int = ORDER.disorder
) -> DataFrame:
    """Route each create event to ``paid`` if paid in less than ``timeout`` seconds, otherwise to ``timeout``."""
    rule = Rule(
        lambda events: classify_creates(events, timeout),
        decided_at=f"coalesce(pay_ts, create_ts + {max(timeout - 1, 0)})",
        memory=timeout,
    )
    router = job.router(CREATE_OUTCOME_MESSAGES, CREATE_SCHEMA)
    run_rule(job, job.events(ORDER).drop("tx_id"), rule, wait, router.write)
    return router.read()


def watch_order_status(
    job: Job, *, timeout: int = PAY_TIMEOUT, wait: int = ORDER.disorder
) -> DataFrame:
    """Write each order's outcomes to ``paid``, ``no_pay`` and ``pay_without_open_order``."""
    rule = Rule(
        lambda events: classify_order_events(events, timeout),
        decided_at=f"coalesce(pay_ts, create_ts + {timeout})",
        memory=timeout,
    )
    router = job.router(ORDER_OUTCOME_MESSAGES, STATUS_SCHEMA)
    run_rule(job, job.events(ORDER).drop("tx_id"), rule, wait, router.write)
    return router.read()


def backfill_order_status(
    orders: DataFrame, output_dir: str, *, timeout: int = PAY_TIMEOUT
) -> DataFrame:
    """Replace the outputs ``paid``, ``no_pay`` and ``pay_without_open_order`` from a table of order events."""

    def open_table(name: str, schema: str) -> SnapshotTable:
        return SnapshotTable(orders.sparkSession, f"{output_dir}/{name}", schema)

    router = OutcomeRouter(ORDER_OUTCOME_MESSAGES, STATUS_SCHEMA, open_table)
    router.write(
        classify_order_events(orders.filter(all_not_null(["order_id", "ts"])), timeout)
    )
    return router.read()


def watch_carts(
    job: Job, *, timeout: int = PAY_TIMEOUT, wait: int = BEHAVIOR.disorder
) -> DataFrame:
    """Read typed events and write cart items not purchased in less than ``timeout`` seconds to ``abandoned``."""

    def detect_abandoned_carts(events: DataFrame) -> DataFrame:
        carts = followed_by(events, ["user_id", "item_id"], IS_CART, IS_BUY, timeout)
        return carts.filter("then_ts IS NULL").selectExpr(
            "*", "ts AS cart_ts", f"ts + {timeout} AS deadline"
        )

    events = (
        job.records(BEHAVIOR_EVENTS)
        .filter(all_not_null(["user_id", "item_id", "ts"]))
        .drop("category_id")
    )
    rule = Rule(
        detect_abandoned_carts,
        decided_at="greatest(deadline - 1, cart_ts)",
        memory=timeout,
    )
    abandoned = job.table(AppendTable, "abandoned", CART_SCHEMA)
    run_rule(job, events.filter(f"{IS_CART} OR {IS_BUY}"), rule, wait, abandoned.write)
    return abandoned.read()


def keep_order_states(job: Job) -> DataFrame:
    """Read typed events and upsert each order's current state into ``orders``, one row per order.

    All aggregates are independent of arrival order, so late events are never dropped.
    """
    events = job.records(ORDER_EVENTS).filter(all_not_null(["order_id", "ts"]))
    aggregates = events.groupBy("order_id").agg(
        F.expr(f"min(IF({IS_CREATE}, ts, NULL)) AS create_ts"),
        F.expr(f"min(IF({IS_PAY}, struct(ts, seq, tx_id), NULL)) AS first_pay"),
        F.expr("max(struct(ts, seq, event_type)) AS last_event"),
        F.expr("count(*) AS event_count"),
    )
    updates = aggregates.selectExpr(
        "order_id",
        "create_ts",
        "first_pay.ts AS pay_ts",
        "first_pay.tx_id",
        "last_event.event_type AS last_event_type",
        "last_event.ts AS last_ts",
        "event_count",
    )
    orders = job.table(
        UpsertTable, "orders", updates.schema, keys=["order_id"], tiered=True
    )
    job.run(updates, orders.write, output_mode="update")
    return orders.read()


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the order timeout job."""
    return watch_order_timeouts(Job.replay(spark, data_dir))


def order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the order status job."""
    return watch_order_status(Job.replay(spark, data_dir))


def route_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route stored orders to the three outcome tables and read the results back."""
    outcomes = backfill_order_status(
        ORDER_EVENTS.read(spark, data_dir), scratch_path(spark, "order-status")
    )
    return outcomes.selectExpr(
        "outcome AS output_name", "seq", "order_id", "create_ts", "pay_ts"
    )


def stream_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events through the cart abandonment job."""
    return watch_carts(Job.replay(spark, data_dir, BEHAVIOR_EVENTS))


def stream_order_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events through the job that maintains the order state table."""
    return keep_order_states(Job.replay(spark, data_dir, ORDER_EVENTS))
