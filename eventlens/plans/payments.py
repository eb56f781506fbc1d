"""Reconciliation of payments against provider receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import SHOP_UTC_OFFSET, day_start
from eventlens.operators.joins import (
    Interval,
    asof_join,
    union_join_sides,
    interval_join,
    lookup_join,
    match_one_to_one,
)
from eventlens.operators.ordered import (
    Ordered,
    next_non_null,
    previous_non_null,
    sum_before,
)
from eventlens.operators.quantiles import exact_quantiles
from eventlens.plans.orders import PAY_TIMEOUT
from eventlens.session import materialize
from eventlens.sources.events import IS_CREATE, IS_PAY, read_orders
from eventlens.sources.tables import ORDER_EVENTS, RECEIPT_EVENTS

# A receipt's timestamp may range from three seconds before its payment to five seconds after it.
RECEIPT_BEFORE, RECEIPT_AFTER = 3, 5

# In the join output, ``left`` is the payment and ``right`` is the receipt.
MATCH_OUTCOME_SQL = """
    CASE WHEN right IS NULL THEN 'pay_without_receipt' WHEN left IS NULL THEN 'receipt_without_pay'
    ELSE 'matched' END AS outcome"""
PAIR_COLUMNS = (
    "coalesce(left.tx_id, right.tx_id) AS tx_id",
    "left.seq AS pay_seq",
    "left.order_id",
    "left.ts AS pay_ts",
    "right.seq AS receipt_seq",
    "right.pay_channel",
    "right.ts AS receipt_ts",
)


def filter_payments(orders: DataFrame) -> DataFrame:
    return orders.filter(IS_PAY).drop("event_type")


def reconcile_stored_payments(
    spark: SparkSession,
    data_dir: str,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Match stored payments to receipts using ``match_one_to_one``."""
    return match_one_to_one(
        union_join_sides(*_read_payments_and_receipts(spark, data_dir)),
        "tx_id",
        Interval(before, after),
    )


def pay_receipt_interval_join(
    spark: SparkSession,
    data_dir: str,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
    parts: int = 1,
) -> DataFrame:
    """Join each payment to all receipts for the same transaction within the time bounds.

    Increase ``parts`` to handle skew when one transaction has many rows within a few seconds.
    """
    pairs = interval_join(
        *_read_payments_and_receipts(spark, data_dir),
        "tx_id",
        Interval(before, after),
        parts,
    )
    return pairs.selectExpr(*PAIR_COLUMNS)


def reconcile_matched(
    spark: SparkSession,
    data_dir: str,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Return one-to-one matches between payments and receipts."""
    reconciled = reconcile_stored_payments(spark, data_dir, before, after)
    return reconciled.filter("left IS NOT NULL AND right IS NOT NULL").selectExpr(
        *PAIR_COLUMNS
    )


def pay_without_receipt(
    spark: SparkSession,
    data_dir: str,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Return unmatched payments, with the time gap to the nearest receipt for follow-up."""
    unmatched = reconcile_stored_payments(spark, data_dir, before, after).filter(
        "right IS NULL"
    )
    return unmatched.select(
        "left.seq", "left.order_id", "tx_id", "left.ts", "nearest_gap"
    )


def receipt_without_pay(
    spark: SparkSession,
    data_dir: str,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Return unmatched receipts, with the time gap to the nearest payment for follow-up."""
    unmatched = reconcile_stored_payments(spark, data_dir, before, after).filter(
        "left IS NULL"
    )
    return unmatched.select(
        "right.seq", "tx_id", "right.pay_channel", "right.ts", "nearest_gap"
    )


def reconciliation_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Count matches, unmatched payments and unmatched receipts per payment channel for the daily finance report."""
    day = day_start("coalesce(left.ts, right.ts)", utc_offset)
    outcomes = reconcile_stored_payments(spark, data_dir, before, after).select(
        day, "right.pay_channel", F.expr(MATCH_OUTCOME_SQL)
    )
    return outcomes.groupBy(*outcomes.columns).agg(F.expr("count(*) AS cnt"))


def receipt_gap_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Profile time gaps from receipts to their transaction's nearest payment by channel, to check the join bounds."""
    events = union_join_sides(*_read_payments_and_receipts(spark, data_dir)).drop(
        "order_id"
    )
    pay_ts = "IF(is_right OR tx_id IS NULL, NULL, ts)"
    ordered = Ordered.by(events, ["tx_id"], ["ts", "is_right", "seq"])
    receipts = ordered.scan(
        earlier=previous_non_null(pay_ts), later=next_non_null(pay_ts)
    ).rows.filter("is_right")
    gap = F.expr(
        "ts - IF(later - ts < ts - earlier, later, coalesce(earlier, later)) AS gap"
    )
    gaps = materialize(
        receipts.groupBy("pay_channel", gap).agg(F.expr("count(*) AS cnt")), "gaps"
    )

    conditions = {
        "receipts": "true",
        "no_payment": "gap IS NULL",
        "early": f"gap < {-before}",
        "in_bounds": Interval(before, after).holds("gap"),
        "late": f"gap > {after}",
    }
    quantile_levels = {
        f"gap_p{percent:02}": 10 * percent for percent in (1, 5, 50, 95, 99)
    }
    quantiles = exact_quantiles(
        gaps.filter("gap IS NOT NULL"),
        ["pay_channel"],
        "gap",
        list(quantile_levels.values()),
    )
    return (
        gaps.unionByName(quantiles, allowMissingColumns=True)
        .groupBy("pay_channel")
        .agg(
            *(
                F.expr(f"coalesce(sum(cnt) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr("min(gap) AS min_gap"),
            *(
                F.expr(f"min(gap) FILTER (WHERE per_mille = {level}) AS {name}")
                for name, level in quantile_levels.items()
            ),
            F.expr("max(gap) AS max_gap"),
        )
    )


def order_settlement(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout: int = PAY_TIMEOUT,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Derive each order's settlement status from its first create event, next payment and earliest matching receipt."""
    events = read_orders(spark, data_dir).filter(f"{IS_CREATE} OR {IS_PAY}")
    annotated = Ordered.by(events, ["order_id"]).scan(
        earlier_creates=sum_before(f"int({IS_CREATE})"),
        pay=next_non_null(f"IF({IS_PAY}, struct(ts, tx_id), NULL)"),
    )
    orders = annotated.rows.filter(f"{IS_CREATE} AND earlier_creates = 0").selectExpr(
        "order_id AS seq",
        "ts AS create_ts",
        "pay.ts AS pay_ts",
        "pay.tx_id",
        f"pay.ts - {before} AS ts",
    )
    receipts = RECEIPT_EVENTS.read(spark, data_dir, "ts").drop("pay_channel")
    status = f"""
        CASE WHEN pay_ts IS NULL THEN 'unpaid'
             WHEN pay_ts - create_ts >= {timeout} THEN 'paid_late'
             WHEN match IS NULL THEN 'no_receipt'
             ELSE 'settled' END AS status"""
    joined = asof_join(orders, receipts, ["tx_id"], before + after, forward=True)
    return joined.selectExpr(
        "seq AS order_id",
        status,
        "create_ts",
        "pay_ts",
        "tx_id",
        "match.ts AS receipt_ts",
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid through multiple transactions and count the transactions with a receipt, for refunds."""
    payments = filter_payments(read_orders(spark, data_dir, "tx_id"))
    transactions = payments.groupBy("order_id", "tx_id").agg(
        F.expr("min(ts) AS first_ts"), F.expr("max(ts) AS last_ts")
    )
    received = (
        RECEIPT_EVENTS.read(spark, data_dir)
        .selectExpr("tx_id", "true AS is_received")
        .distinct()
    )
    orders = lookup_join(transactions, received, ["tx_id"], "left").groupBy("order_id")
    return orders.agg(
        F.expr("count(*) AS tx_count"),
        F.expr("count(is_received) AS received_count"),
        F.expr("min(first_ts) AS first_pay_ts"),
        F.expr("max(last_ts) AS last_pay_ts"),
    ).filter("tx_count > 1")


def _read_payments_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return filter_payments(
        ORDER_EVENTS.read(spark, data_dir, "ts")
    ), RECEIPT_EVENTS.read(spark, data_dir, "ts")
