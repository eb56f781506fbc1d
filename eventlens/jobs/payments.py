"""Streaming reconciliation of payments with payment provider receipts."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.joins import (
    Interval,
    union_join_sides,
    interval_join,
    match_one_to_one,
)
from eventlens.plans.payments import (
    MATCH_OUTCOME_SQL,
    PAIR_COLUMNS,
    RECEIPT_AFTER,
    RECEIPT_BEFORE,
    filter_payments,
)
from eventlens.sinks.tables import AppendTable
from eventlens.sources.feeds import ORDER, RECEIPT
from eventlens.streaming.job import Job
from eventlens.streaming.rules import Rule, run_rule
from eventlens.streaming.watermarks import with_watermark

PAIR_SCHEMA = (
    "tx_id STRING, pay_seq BIGINT, order_id BIGINT, pay_ts BIGINT,"
    " receipt_seq BIGINT, pay_channel STRING, receipt_ts BIGINT"
)
RECONCILIATION_MESSAGES = {
    "matched": "Payment {tx_id} for order {order_id} was received by {pay_channel}",
    "pay_without_receipt": "Payment {tx_id} for order {order_id} at {pay_ts} UTC has no receipt",
    "receipt_without_pay": "Receipt {tx_id} at {receipt_ts} UTC has no payment",
}


def join_receipts(
    job: Job,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
    wait: int = ORDER.disorder,
    parts: int = 1,
) -> DataFrame:
    """Interval-join payments and receipts on ``tx_id`` and write all matches to ``pairs``.

    Increase ``parts`` before the first run if the join key is skewed, with many rows for one ``tx_id`` within seconds.
    """
    # With an IS NOT NULL filter, the column would be nullable only in batches containing a time marker,
    # and Spark rejects schema changes in join state.
    has_transaction = "coalesce(tx_id, '') != ''"
    payments = with_watermark(
        job, filter_payments(job.events(ORDER)).filter(has_transaction), wait
    )
    receipts = with_watermark(job, job.events(RECEIPT).filter(has_transaction), wait)
    pairs = job.table(AppendTable, "pairs", PAIR_SCHEMA)
    joined = interval_join(payments, receipts, "tx_id", Interval(before, after), parts)
    job.run(joined.selectExpr(*PAIR_COLUMNS), pairs.write)
    return pairs.read()


def reconcile_receipts(
    job: Job,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
    wait: int = ORDER.disorder,
) -> DataFrame:
    """Match payments and receipts one-to-one into ``matched``, ``pay_without_receipt`` and ``receipt_without_pay``.

    The watermark follows the slower feed, so results do not depend on how the two feeds interleave. An event
    delayed by more than ``wait`` may go unmatched, but every event is reported exactly once.
    """

    def drop_consumed_events(events: DataFrame, results: DataFrame) -> DataFrame:
        consumed_keys = results.selectExpr(
            "inline(array_compact(array(left, right)))"
        ).select("is_right", "seq")
        return events.join(consumed_keys, ["is_right", "seq"], "left_anti")

    rule = Rule(
        lambda events: match_one_to_one(events, "tx_id", Interval(before, after)),
        decided_at="decided_at",
        memory=max(before, after),
        unspent=drop_consumed_events,
        takes_late_events=True,
    )
    router = job.router(RECONCILIATION_MESSAGES, f"outcome STRING, {PAIR_SCHEMA}")

    def write_batch(results: DataFrame, batch_id: int) -> None:
        router.write(results.selectExpr(MATCH_OUTCOME_SQL, *PAIR_COLUMNS), batch_id)

    events = union_join_sides(filter_payments(job.events(ORDER)), job.events(RECEIPT))
    run_rule(job, events, rule, wait, write_batch, inputs=("NOT is_right", "is_right"))
    return router.read()


def pay_receipt_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the payment-receipt interval join job."""
    return join_receipts(Job.replay(spark, data_dir))


def pay_receipt_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored log lines through the payment reconciliation job."""
    return reconcile_receipts(Job.replay(spark, data_dir))
