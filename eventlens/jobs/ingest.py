"""Ingest text files from a landing directory into a table of log lines, and parse those into typed event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import materialize, scratch_path
from eventlens.sinks.tables import AppendTable, SnapshotTable
from eventlens.sources import feeds
from eventlens.sources.feeds import (
    REJECTED_SCHEMA,
    Feed,
    get_feed,
    get_rejected_lines,
    verdicts,
)
from eventlens.sources.tables import LOG_LINES
from eventlens.streaming.job import Job


class BadLineError(ValueError):
    """Raised when strict validation finds a line that cannot be parsed into an event."""


def collect_lines(job: Job) -> DataFrame:
    """Append each text file in a landing directory to ``lines`` exactly once, numbering lines in arrival order."""
    lines = job.table(AppendTable, "lines", LOG_LINES.schema)
    job.collect_lines(lines)
    return lines.read()


def load_stream(job: Job, *, feed: str) -> DataFrame:
    """Parse a stream of one feed's lines into ``events``, writing invalid lines to ``quarantine``."""
    feed_spec = get_feed(feed)
    events = job.table(AppendTable, "events", feed_spec.table.schema)
    job.run(job.events(feed_spec), events.write)
    return events.read()


def load_table(lines: DataFrame, output: str, *, feed: str) -> DataFrame:
    """Parse a table of one feed's lines into ``events``, writing invalid lines to ``quarantine``.

    Lines whose ``seq`` is already stored are skipped, so loads are idempotent and may overlap.
    """
    spark = lines.sparkSession
    feed_spec = get_feed(feed)
    events = AppendTable(spark, f"{output}/events", feed_spec.table.schema)
    events.write_missing(feed_spec.events(lines), "seq")
    quarantine = AppendTable(spark, f"{output}/quarantine", REJECTED_SCHEMA)
    quarantine.write_missing(get_rejected_lines(lines, [feed_spec]), "seq")
    return events.read()


def check_lines(lines: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Count lines by feed and validation result, and write invalid ones to ``bad_lines``.

    Strict mode instead raises an error identifying the first invalid line, and publishes nothing.
    """
    # Valid lines aggregate to one row per feed while invalid ones stay separate, so one scan yields both results.
    bad_line = F.expr("IF(verdict = 'ok', NULL, struct(seq, line)) AS bad_line")
    grouped = verdicts(lines).groupBy("feed", "verdict", bad_line)
    validation_counts = materialize(
        grouped.agg(F.expr("count(*) AS line_count"), F.expr("min(seq) AS first_seq")),
        "verdicts",
    )

    bad_lines = validation_counts.filter("verdict != 'ok'").select(
        "feed", "verdict", "bad_line.*"
    )
    if strict and (bad_row := bad_lines.orderBy("seq").first()):
        raise BadLineError(
            f"Line {bad_row.seq} of feed {bad_row.feed!r} is {bad_row.verdict}: {bad_row.line!r}"
        )
    SnapshotTable(lines.sparkSession, f"{output}/bad_lines", REJECTED_SCHEMA).write(
        bad_lines
    )
    agg_exprs = F.expr("sum(line_count) AS line_count"), F.expr(
        "min(first_seq) AS first_seq"
    )
    return validation_counts.groupBy("feed", "verdict").agg(*agg_exprs)


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored log lines by feed and validation result."""
    return check_lines(LOG_LINES.read(spark, data_dir), scratch_path(spark, "check"))


def ingest_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored user behaviour lines into events."""
    return _load_stored_feed(spark, data_dir, feeds.BEHAVIOR)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored access log lines into requests with UTC timestamps."""
    return _load_stored_feed(spark, data_dir, feeds.ACCESS)


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored ad-click lines into events."""
    return _load_stored_feed(spark, data_dir, feeds.AD_CLICK)


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored login lines into events."""
    return _load_stored_feed(spark, data_dir, feeds.LOGIN)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored order lines into events."""
    return _load_stored_feed(spark, data_dir, feeds.ORDER)


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored receipt lines into events."""
    return _load_stored_feed(spark, data_dir, feeds.RECEIPT)


def _load_stored_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return load_table(
        LOG_LINES.read(spark, data_dir), scratch_path(spark, "load"), feed=feed.name
    )
