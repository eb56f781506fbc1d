"""An open-items ledger of the payments and receipts left unmatched by reconciliation, carried forward daily."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ordered import with_row_number
from eventlens.plans.payments import reconcile_stored_payments
from eventlens.session import materialize, scratch_path
from eventlens.sinks.tables import AppendTable, SnapshotTable

_ITEM_COLUMNS = ("side", "seq", "tx_id", "ts")
_POSTING_SCHEMA = "side STRING, seq BIGINT, tx_id STRING, ts BIGINT, posting BIGINT, partner STRUCT<seq BIGINT, ts BIGINT>"
_PAIR_SCHEMA = (
    "tx_id STRING, pay_seq BIGINT, pay_ts BIGINT, receipt_seq BIGINT, receipt_ts BIGINT"
)


def post_to_ledger(items: DataFrame, output: str) -> DataFrame:
    """Post one or more days of items (``side, seq, tx_id, ts``) and write newly matched pairs to ``cleared``.

    Each item clears the earliest posted open item on the opposite side of its transaction, regardless of age. The
    latest ``postings`` snapshot holds the open items. Previously posted items are skipped, so posting is idempotent,
    even after a partial failure. Returns the full ledger, including how long each item is or was open.
    """
    spark = items.sparkSession
    postings = SnapshotTable(spark, f"{output}/postings", _POSTING_SCHEMA)
    cleared = AppendTable(spark, f"{output}/cleared", _PAIR_SCHEMA)
    version = postings.next_version()
    if version:
        cleared.write(_get_matched_pairs(postings.read()), version - 1)

    items = materialize(items.select(*_ITEM_COLUMNS).distinct(), "items")
    min_ts = items.selectExpr("min(ts)").first()[0]
    posted_items = _build_ledger_entries(postings.read(), cleared.read()).filter(
        F.col("ts") >= F.lit(min_ts)
    )
    new_items = items.join(posted_items, ["side", "seq"], "left_anti").selectExpr(
        *_ITEM_COLUMNS, f"{version}L AS posting"
    )
    postings.write(
        _match_items_fifo(
            postings.read()
            .filter("partner IS NULL")
            .drop("partner")
            .unionByName(new_items)
        ),
        version,
    )
    cleared.write(_get_matched_pairs(postings.read()), version)

    entries = _build_ledger_entries(postings.read(), cleared.read())
    max_ts = entries.selectExpr("coalesce(max(ts), 0)").first()[0]
    return entries.selectExpr(
        *_ITEM_COLUMNS,
        "IF(partner_seq IS NULL, 'open', 'cleared') AS status",
        "partner_seq",
        f"greatest(ts, coalesce(partner_ts, {max_ts})) - ts AS open_seconds",
    )


def _match_items_fifo(items: DataFrame) -> DataFrame:
    """Add a ``partner`` column by FIFO matching: a transaction's nth payment matches its nth receipt."""
    numbered_df = with_row_number(
        items.filter("tx_id IS NOT NULL"),
        ["tx_id", "side"],
        ["posting", "ts", "seq"],
        "place",
    )
    pair_window = "OVER (PARTITION BY tx_id, place ORDER BY side)"
    partner_expr = f"coalesce(lead(struct(seq, ts)) {pair_window}, lag(struct(seq, ts)) {pair_window}) AS partner"
    paired_df = numbered_df.selectExpr(*items.columns, partner_expr)
    return paired_df.unionByName(
        items.filter("tx_id IS NULL"), allowMissingColumns=True
    )


def _get_matched_pairs(posted_items: DataFrame) -> DataFrame:
    return posted_items.filter("side = 'pay' AND partner IS NOT NULL").selectExpr(
        "tx_id",
        "seq AS pay_seq",
        "ts AS pay_ts",
        "partner.seq AS receipt_seq",
        "partner.ts AS receipt_ts",
    )


def _build_ledger_entries(
    posted_items: DataFrame, matched_pairs: DataFrame
) -> DataFrame:
    """Return all open and cleared items, with ``partner_seq`` and ``partner_ts`` columns."""
    cleared_items = matched_pairs.selectExpr(
        "stack(2, 'pay', pay_seq, tx_id, pay_ts, receipt_seq, receipt_ts,"
        " 'receipt', receipt_seq, tx_id, receipt_ts, pay_seq, pay_ts)"
    )
    open_items = posted_items.filter("partner IS NULL")
    return open_items.selectExpr(
        *_ITEM_COLUMNS, "partner.seq AS partner_seq", "partner.ts AS partner_ts"
    ).union(cleared_items)


def open_items_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all stored payments and receipts, post the unmatched ones, and return the ledger."""
    unmatched_df = reconcile_stored_payments(spark, data_dir).filter(
        "left IS NULL OR right IS NULL"
    )
    items = unmatched_df.selectExpr(
        "IF(left IS NULL, 'receipt', 'pay') AS side", "coalesce(left, right) AS item"
    )
    return post_to_ledger(items.select("side", "item.*"), scratch_path(spark, "ledger"))
