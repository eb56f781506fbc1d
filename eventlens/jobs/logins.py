"""Streaming alerts for repeated login failures and new IPs. Each job writes alerts with a message to ``alerts``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.hashing import STATE_BUCKETS, hash_bucket_sql
from eventlens.functions.text import message
from eventlens.operators.joins import lookup_join
from eventlens.operators.ordered import EVENT_ORDER, with_row_number
from eventlens.plans import logins
from eventlens.plans.logins import PAIR_THRESHOLD_SECONDS, RUN_THRESHOLD_SECONDS
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable, UpsertTable
from eventlens.sources.events import IS_FAILURE, IS_SUCCESS
from eventlens.sources.feeds import LOGIN
from eventlens.sources.tables import LOGIN_EVENTS
from eventlens.streaming.clock import MicroBatch, run_with_watermark
from eventlens.streaming.job import Job
from eventlens.streaming.rules import Rule, run_rule

BURST_SCHEMA = "user_id BIGINT, first_ts BIGINT, last_ts BIGINT, fail_count BIGINT"
PAIR_SCHEMA = "user_id BIGINT, first_seq BIGINT, second_seq BIGINT, first_ts BIGINT, second_ts BIGINT"
RUN_SCHEMA = "user_id BIGINT, first_seq BIGINT, last_seq BIGINT, first_ts BIGINT, last_ts BIGINT, fail_count BIGINT"
NEW_ADDRESS_SCHEMA = (
    "seq BIGINT, user_id BIGINT, ip STRING, ts BIGINT, known_ips BIGINT"
)

_NEW_ADDRESS_MESSAGE = "User {user_id} signed in from {ip} for the first time; addresses known before: {known_ips}"
_PAIR_MESSAGE = (
    "User {user_id} failed to log in at {first_ts} and again at {second_ts} UTC"
)
_RUN_MESSAGE = "User {user_id} failed to log in {fail_count} times between {first_ts} and {last_ts} UTC"


class _AlertSink:
    """Sink for a job's ``alerts`` table that adds a formatted message to each row."""

    def __init__(self, job: Job, schema: str, template: str):
        self._table = job.table(AppendTable, "alerts", f"{schema}, message STRING")
        self._message = message(template)

    def write(self, alerts: DataFrame, batch_id: int) -> None:
        self._table.write(alerts.select("*", self._message), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("message")


def alert_on_bursts(
    job: Job, *, interval: int = PAIR_THRESHOLD_SECONDS, wait: int = LOGIN.disorder
) -> DataFrame:
    """Alert when a login failure is followed by more failures, and no other event, within ``interval`` seconds."""

    def drop_consumed_events(events: DataFrame, bursts: DataFrame) -> DataFrame:
        burst_ends = bursts.groupBy("user_id").agg(
            F.expr("max(last_ts) AS spent_until")
        )
        return (
            lookup_join(events, burst_ends, ["user_id"], "left")
            .filter("(ts <= spent_until) IS NOT TRUE")
            .drop("spent_until")
        )

    rule = Rule(
        lambda events: logins.detect_failure_bursts(events, interval),
        decided_at=f"first_ts + {interval}",
        memory=interval,
        unspent=drop_consumed_events,
    )
    alerts = _AlertSink(job, BURST_SCHEMA, _RUN_MESSAGE)
    run_rule(job, job.events(LOGIN), rule, wait, alerts.write)
    return alerts.read()


def alert_on_arriving_pairs(
    job: Job, *, max_gap: int = PAIR_THRESHOLD_SECONDS, buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Alert immediately when two of a user's failures arrive consecutively, at most ``max_gap`` seconds apart.

    State holds each user's last event, hash-partitioned into ``buckets``. A batch reads only its users' buckets.
    """
    events = job.events(LOGIN).drop("ip")
    alerts = _AlertSink(job, PAIR_SCHEMA, _PAIR_MESSAGE)
    state_options = {
        "keys": ["user_id"],
        "partitions": {"bucket": hash_bucket_sql("user_id", buckets)},
        "tiered": True,
    }
    last_events = job.state(UpsertTable, "last_events", events.schema, **state_options)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            previous = last_events.read(
                before=batch_id, matching=batch.select("user_id")
            )
            alerts.write(
                logins.detect_failure_pairs_by_arrival(
                    batch.unionByName(previous), max_gap
                ),
                batch_id,
            )
            latest = batch.groupBy("user_id").agg(
                F.expr("max(struct(seq, event_type, ts)) AS event")
            )
            last_events.write(
                latest.select("user_id", "event.*"), batch_id, keep=IS_FAILURE
            )

    job.run(events, process_batch)
    return alerts.read()


def alert_on_next_failure(
    job: Job, *, within: int = PAIR_THRESHOLD_SECONDS, wait: int = LOGIN.disorder
) -> DataFrame:
    """Alert when a user has two consecutive failures in event-time order, less than ``within`` seconds apart."""
    rule = Rule(
        lambda events: logins.detect_failure_pairs(events, within),
        decided_at="second_ts",
        memory=within,
    )
    alerts = _AlertSink(job, PAIR_SCHEMA, _PAIR_MESSAGE)
    run_rule(job, job.events(LOGIN), rule, wait, alerts.write)
    return alerts.read()


def alert_on_consecutive_failures(
    job: Job,
    *,
    failures: int = 2,
    within: int = RUN_THRESHOLD_SECONDS,
    wait: int = LOGIN.disorder,
) -> DataFrame:
    """Alert when a user has ``failures`` consecutive failed logins in less than ``within`` seconds."""
    rule = Rule(
        lambda events: logins.detect_consecutive_failures(events, failures, within),
        decided_at="last_ts",
        memory=within,
    )
    alerts = _AlertSink(job, RUN_SCHEMA, _RUN_MESSAGE)
    run_rule(job, job.events(LOGIN), rule, wait, alerts.write)
    return alerts.read()


def alert_on_new_addresses(
    job: Job,
    *,
    history: str | None = None,
    wait: int = LOGIN.disorder,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Alert when a returning user logs in from an IP address they have not used before.

    The first run bootstraps state from ``history``, a directory containing the stored logins. Logins are buffered
    for the watermark delay ``wait`` and processed in event-time order; late logins are ordered after those already
    processed. Address state is hash-partitioned by user into ``buckets``.
    """
    address_keys = ["user_id", "ip"]
    alerts = _AlertSink(job, NEW_ADDRESS_SCHEMA, _NEW_ADDRESS_MESSAGE)
    state_options = {
        "keys": address_keys,
        "partitions": {"bucket": hash_bucket_sql("user_id", buckets)},
        "tiered": True,
    }
    addresses = job.state(
        UpsertTable, "addresses", "user_id BIGINT, ip STRING", **state_options
    )
    if history and not addresses.folder.count("batch=*"):
        historical_logins = LOGIN_EVENTS.read(job.spark, history, *address_keys).filter(
            IS_SUCCESS
        )
        addresses.write(historical_logins.select(*address_keys).distinct(), batch_id=-1)

    def process_batch(new_logins: DataFrame, batch: MicroBatch) -> None:
        pending_logins = batch.resume("waiting_sign_ins", new_logins)
        batch.carry("waiting_sign_ins", pending_logins.filter(f"ts >= {batch.now}"))
        ready_logins = pending_logins.filter(f"ts < {batch.now}")
        known_addresses = addresses.read(
            before=batch.batch_id, matching=ready_logins.select("user_id")
        )
        first_logins = (
            ready_logins.groupBy(*address_keys)
            .agg(F.expr("min(struct(ts, seq)) AS first"))
            .select(*address_keys, "first.*")
        )
        with cached(
            first_logins.join(known_addresses, address_keys, "left_anti")
        ) as new_addresses:
            ranked = with_row_number(new_addresses, ["user_id"], EVENT_ORDER, "place")
            with_counts = lookup_join(
                ranked, known_addresses.groupBy("user_id").count(), ["user_id"], "left"
            )
            with_counts = with_counts.withColumn(
                "known_ips", F.expr("coalesce(count, 0) + place - 1")
            )
            alerts.write(with_counts.filter("known_ips > 0"), batch.batch_id)
            addresses.write(new_addresses, batch.batch_id)

    run_with_watermark(
        job,
        job.events(LOGIN).filter(f"{IS_SUCCESS} AND ip IS NOT NULL").drop("event_type"),
        wait,
        process_batch,
    )
    return alerts.read()


def login_fail_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the failure burst alert job."""
    return alert_on_bursts(Job.replay(spark, data_dir))


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the alert job for failure pairs in arrival order."""
    return alert_on_arriving_pairs(Job.replay(spark, data_dir))


def login_fail_next_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the alert job for failure pairs in event-time order."""
    return alert_on_next_failure(Job.replay(spark, data_dir))


def login_fail_consecutive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the consecutive failure alert job."""
    return alert_on_consecutive_failures(Job.replay(spark, data_dir))


def login_new_address_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the new IP alert job, bootstrapping state from the stored logins."""
    return alert_on_new_addresses(Job.replay(spark, data_dir), history=data_dir)
